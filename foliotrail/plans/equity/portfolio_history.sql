WITH totals AS (
    SELECT portfolio_id, file_date, coalesce(sum(market_value), 0) AS market_value,
           coalesce(sum(loan_value), 0) AS loan_value, coalesce(sum(equity), 0) AS equity
    FROM {platform_history}
    GROUP BY ALL
)
SELECT *,
       loan_value - lag(loan_value) OVER series AS loan_diff_1,
       market_value - lag(market_value, 1) OVER series AS value_diff_1,
       market_value - lag(market_value, 5) OVER series AS value_diff_5,
       market_value - lag(market_value, 21) OVER series AS value_diff_21,
       value_diff_1 / nullif(lag(market_value, 1) OVER series, 0) AS value_ratio_1,
       value_diff_5 / nullif(lag(market_value, 5) OVER series, 0) AS value_ratio_5,
       value_diff_21 / nullif(lag(market_value, 21) OVER series, 0) AS value_ratio_21,
       equity - lag(equity, 1) OVER series AS equity_diff_1,
       equity - lag(equity, 5) OVER series AS equity_diff_5,
       equity - lag(equity, 21) OVER series AS equity_diff_21,
       equity_diff_1 / nullif(lag(equity, 1) OVER series, 0) AS equity_ratio_1,
       equity_diff_5 / nullif(lag(equity, 5) OVER series, 0) AS equity_ratio_5,
       equity_diff_21 / nullif(lag(equity, 21) OVER series, 0) AS equity_ratio_21
FROM totals
WINDOW series AS (PARTITION BY portfolio_id ORDER BY file_date)
