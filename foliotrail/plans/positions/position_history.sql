WITH positions AS (
    SELECT portfolio_id, platform, code, file_date, sum(units)::DECIMAL(28, 4) AS units,
           max(price) AS price, sum(market_value)::DECIMAL(28, 2) AS market_value
    FROM {open_lines}
    WHERE code IS NOT NULL
    GROUP BY ALL
)
SELECT *,
       market_value - lag(market_value, 1) OVER series AS value_diff_1,
       market_value - lag(market_value, 5) OVER series AS value_diff_5,
       market_value - lag(market_value, 21) OVER series AS value_diff_21,
       value_diff_1 / nullif(lag(market_value, 1) OVER series, 0) AS value_ratio_1,
       value_diff_5 / nullif(lag(market_value, 5) OVER series, 0) AS value_ratio_5,
       value_diff_21 / nullif(lag(market_value, 21) OVER series, 0) AS value_ratio_21,
       units - lag(units, 1) OVER series AS units_diff_1,
       units - lag(units, 5) OVER series AS units_diff_5,
       units - lag(units, 21) OVER series AS units_diff_21,
       units_diff_1 / nullif(lag(units, 1) OVER series, 0) AS units_ratio_1,
       units_diff_5 / nullif(lag(units, 5) OVER series, 0) AS units_ratio_5,
       units_diff_21 / nullif(lag(units, 21) OVER series, 0) AS units_ratio_21
FROM positions
WINDOW series AS (PARTITION BY portfolio_id, platform, code ORDER BY file_date)
