WITH balances AS (
    SELECT portfolio_id, platform, file_date, market_value,
           if(platform = 'NAB', terms.loan_value, 0)::DECIMAL(28, 2) AS loan_value,
           market_value - if(platform = 'NAB', terms.loan_value, 0) AS equity,
           if(platform = 'NAB', terms.interest_rate, 0)::DECIMAL(9, 4) AS interest_rate
    FROM {platform_value}
    JOIN {daily_loan_terms} terms USING (portfolio_id, file_date)
)
SELECT *,
       interest_rate - lag(interest_rate) OVER series AS rate_diff_1,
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
FROM balances
WINDOW series AS (PARTITION BY portfolio_id, platform ORDER BY file_date)
