"""Platform labels, lag offsets and key columns shared across the library."""

# Platform labels: the margin lender, the broker, and both combined.
LENDER = "NAB"
BROKER = "CMC"
TOTAL = "Total"

# Lag offsets for computing changes, in observations: about a day, a week and a month of trading.
LAGS = (1, 5, 21)

# Time zone of the capture timestamp in snapshot names.
CAPTURE_ZONE = "Australia/Melbourne"

PORTFOLIO_KEY = ["portfolio_id"]
DAY_KEY = ["portfolio_id", "file_date"]
PLATFORM_KEY = ["portfolio_id", "platform"]
PLATFORM_DAY_KEY = ["portfolio_id", "platform", "file_date"]
POSITION_KEY = ["portfolio_id", "platform", "code"]
ARCHIVE_KEY = ["portfolio_id", "feed", "snapshot_name"]
SNAPSHOT_KEY = ["portfolio_id", "snapshot_name", "file_date"]
LINE_KEY = ["portfolio_id", "snapshot_name", "file_date", "row_no"]
