"""Printf-style templates for the daily message.

Spelling and double spaces intentionally match the messages that portfolio owners already receive.
"""

SUBJECT = "Daily portfolio report"

UP_TO_DATE = "Data up to date for today: %s"
OUT_OF_DATE = "ERROR - data out of date, most recent date: %s, todays date: %s"
EQUITY = "%s Equity:  %s"
EQUITY_CHANGE = "- %s diff:  %s (%s)"
GROWTH = "Annualised equity growth since inception %s:  %s"
RATE_CHANGE = "Interest rate has %s by:  %s%%"
LOAN_CHANGE = "Loan amount %s by:  %s"
UNITS_CHANGE = "Units %s today  %s:  %s (%s)"

# Display label for each change horizon, keyed by number of observations.
HORIZONS = {1: "daily", 5: "5 bus day", 21: "21 bus day"}

# Placeholder for missing values.
MISSING = "n/a"
