SELECT portfolio_id, captured_at, local_time::DATE AS file_date, source_file,
       CASE WHEN source_file IS NULL THEN 'no_holdings_file' WHEN bytes IS NULL THEN 'no_payload'
            ELSE 'not_utf8' END AS reason
FROM {chosen_downloads}
WHERE source_file IS NULL OR text IS NULL
