WITH dated AS (
    SELECT DISTINCT portfolio_id, feed, snapshot_name,
           try_cast(regexp_extract(snapshot_name, '^[0-9]{4}-[0-9]{2}-[0-9]{2}') AS DATE) AS file_date,
           CASE WHEN feed NOT IN ('market-data-html-raw', 'summary-data-html-raw', 'loan-details-html-raw',
                                  'transactions-html-raw', 'interest-html-raw', 'cmc-holdings') THEN 'unknown_feed'
                WHEN file_date IS NULL THEN 'bad_name' ELSE 'listed' END AS status,
           strlen(payload) AS payload_bytes
    FROM raw_snapshots
)
SELECT portfolio_id, feed, snapshot_name, file_date, status,
       status = 'listed'
           AND snapshot_name = max(snapshot_name) OVER (PARTITION BY portfolio_id, feed, file_date) AS is_last,
       payload_bytes
FROM dated
