WITH months AS (
    SELECT portfolio_id, date_trunc('month', file_date)::DATE AS month_start,
           count(*) OVER whole_month AS observations, file_date AS closing_date, market_value, loan_value, equity,
           min(equity) OVER whole_month AS min_equity, max(equity) OVER whole_month AS max_equity
    FROM {portfolio_history}
    WINDOW whole_month AS (PARTITION BY portfolio_id, date_trunc('month', file_date))
    QUALIFY file_date = max(file_date) OVER whole_month
)
SELECT months.*, months.equity - earlier.equity AS equity_change
FROM months
LEFT JOIN months earlier
    ON earlier.portfolio_id = months.portfolio_id AND earlier.month_start = months.month_start - INTERVAL 1 MONTH
