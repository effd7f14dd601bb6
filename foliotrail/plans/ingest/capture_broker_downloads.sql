SELECT portfolio_id, 'cmc-holdings' AS feed, strftime(local_time, '%Y-%m-%d--%H-%M-%p.csv') AS snapshot_name,
       local_time::DATE AS file_date, source_file, text AS payload
FROM {chosen_downloads}
WHERE source_file IS NOT NULL AND text IS NOT NULL
QUALIFY captured_at = max(captured_at) OVER (PARTITION BY portfolio_id, snapshot_name)
