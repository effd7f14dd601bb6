WITH newest AS (
    SELECT DISTINCT * FROM broker_holdings
    QUALIFY rank() OVER (PARTITION BY portfolio_id ORDER BY file_date DESC, snapshot_name DESC) = 1
)
SELECT portfolio_id, code, file_date, snapshot_name, count(*) AS line_count, sum(units) AS units,
       sum(market_value) AS market_value
FROM newest
WHERE code IS NOT NULL AND units IS DISTINCT FROM 0
GROUP BY ALL
