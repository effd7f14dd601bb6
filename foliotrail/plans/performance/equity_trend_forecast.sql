WITH recent AS (
    SELECT portfolio_id, file_date, equity, file_date - DATE '2022-12-22' AS day_number
    FROM {portfolio_history}
    WHERE file_date <= DATE '2022-12-15'
    QUALIFY row_number() OVER (PARTITION BY portfolio_id ORDER BY file_date DESC) <= 21
)
SELECT portfolio_id, count(*) AS observations, max(file_date) AS last_date,
       regr_slope(equity, day_number) AS daily_trend, regr_intercept(equity, day_number) AS forecast_equity
FROM recent
GROUP BY portfolio_id
HAVING count(*) >= 2
