WITH sums AS (
    SELECT portfolio_id, platform, file_date, code, sum(units) AS units, sum(market_value) AS market_value,
           snapshot_name = min(snapshot_name) OVER whole_day AS is_first,
           snapshot_name = max(snapshot_name) OVER whole_day AS is_last
    FROM {holding_lines}
    GROUP BY portfolio_id, platform, file_date, snapshot_name, code
    WINDOW whole_day AS (PARTITION BY portfolio_id, platform, file_date)
    QUALIFY code IS NOT NULL AND is_first <> is_last
)
SELECT portfolio_id, platform, file_date, code,
       CASE WHEN earlier.code IS NULL THEN 'added' WHEN later.code IS NULL THEN 'removed' ELSE 'changed' END AS change,
       earlier.units AS first_units, later.units AS last_units,
       earlier.market_value AS first_market_value, later.market_value AS last_market_value
FROM (FROM sums WHERE is_first) earlier
FULL JOIN (FROM sums WHERE is_last) later USING (portfolio_id, platform, file_date, code)
WHERE change <> 'changed'
   OR first_units IS DISTINCT FROM last_units
   OR first_market_value IS DISTINCT FROM last_market_value
