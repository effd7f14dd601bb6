-- The lines of each day's last snapshot whose units are not 0.
SELECT *
FROM (
    SELECT * FROM {holding_lines}
    QUALIFY snapshot_name = max(snapshot_name) OVER (PARTITION BY portfolio_id, platform, file_date)
)
WHERE units IS DISTINCT FROM 0
