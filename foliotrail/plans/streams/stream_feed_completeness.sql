WITH arrivals AS (
    SELECT portfolio_id, file_date, feed, min(stored_at) AS stored_at
    FROM {snapshot_catalog}
    JOIN raw_snapshots USING (portfolio_id, feed, snapshot_name)
    WHERE status = 'listed'
    GROUP BY ALL
),
days AS (SELECT portfolio_id, file_date, list(feed) AS present, max(stored_at) AS newest FROM arrivals GROUP BY ALL)
SELECT portfolio_id, file_date, len(present)::INTEGER AS feeds,
       coalesce(array_to_string([
           feed FOR feed IN ['cmc-holdings', 'interest-html-raw', 'loan-details-html-raw',
                             'market-data-html-raw', 'summary-data-html-raw', 'transactions-html-raw']
           IF NOT list_contains(present, feed)
       ], ','), '') AS missing_feeds,
       if(feeds = 6, newest, NULL) AS completed_at,
       coalesce(timezone('UTC', completed_at) <= file_date + TIME '06:35', false) AS on_time
FROM days
