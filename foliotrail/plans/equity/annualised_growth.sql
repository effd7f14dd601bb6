WITH endpoints AS (
    SELECT portfolio_id,
           max(equity) FILTER (file_date = DATE '2022-09-12') AS inception_equity,
           max(equity) FILTER (file_date = DATE '2022-12-15') AS latest_equity
    FROM {platform_history}
    WHERE platform = 'NAB' AND file_date <= DATE '2022-12-15'
    GROUP BY ALL
)
SELECT endpoints.*, latest_equity - inception_equity AS growth, annualised_pct
FROM endpoints
LEFT JOIN (SELECT * FROM {growth_by_day} WHERE file_date = DATE '2022-12-15') USING (portfolio_id)
