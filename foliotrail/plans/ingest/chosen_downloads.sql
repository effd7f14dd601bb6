-- Each broker run with its last-named holdings file, if it has one.
SELECT portfolio_id, captured_at, timezone('Australia/Melbourne', captured_at) AS local_time,
       if(contains(file_name, 'StockHoldings-'), file_name, NULL) AS source_file,
       payload AS bytes, try(decode(payload)) AS text
FROM broker_downloads
QUALIFY row_number() OVER (PARTITION BY portfolio_id, captured_at ORDER BY source_file DESC NULLS LAST) = 1
