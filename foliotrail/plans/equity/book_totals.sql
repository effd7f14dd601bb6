SELECT *, loan_value / nullif(market_value, 0) AS gearing
FROM (
    SELECT file_date, coalesce(platform, 'Total') AS scope, count(DISTINCT portfolio_id) AS portfolios,
           coalesce(sum(market_value), 0) AS market_value, coalesce(sum(loan_value), 0) AS loan_value,
           coalesce(sum(equity), 0) AS equity
    FROM {platform_history}
    GROUP BY file_date, ROLLUP (platform)
)
