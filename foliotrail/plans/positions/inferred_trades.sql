WITH positions AS {position_history},
observed AS (
    SELECT DISTINCT portfolio_id, platform, file_date,
           file_date = min(file_date) OVER (PARTITION BY portfolio_id, platform) AS is_first
    FROM {holding_lines}
),
every_day AS (
    SELECT portfolio_id, platform, code, file_date, is_first,
           if(positions.code IS NULL, 0, units) AS units,
           last_value(price IGNORE NULLS) OVER (PARTITION BY portfolio_id, platform, code ORDER BY file_date) AS price
    FROM (SELECT DISTINCT portfolio_id, platform, code FROM positions)
    JOIN observed USING (portfolio_id, platform)
    LEFT JOIN positions USING (portfolio_id, platform, code, file_date)
),
steps AS (
    SELECT *, lag(units, 1, 0) OVER (PARTITION BY portfolio_id, platform, code ORDER BY file_date) AS earlier
    FROM every_day
    WHERE units IS NOT NULL
)
SELECT portfolio_id, platform, code, file_date,
       CASE WHEN is_first THEN 'initial' WHEN earlier = 0 THEN 'open' WHEN units = 0 THEN 'close'
            WHEN units > earlier THEN 'buy' ELSE 'sell' END AS side,
       units, units - earlier AS units_change, price
FROM steps
WHERE units <> earlier
