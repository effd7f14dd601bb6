SELECT portfolio_id, file_date,
       CASE WHEN count(equity_ratio_1) OVER recent = 21
            THEN stddev_samp(equity_ratio_1) OVER recent * sqrt(252) END AS volatility,
       CASE WHEN count(equity_ratio_1) OVER recent = 21 THEN min(equity_ratio_1) OVER recent END AS worst_ratio
FROM {portfolio_history}
WINDOW recent AS (PARTITION BY portfolio_id ORDER BY file_date ROWS 20 PRECEDING)
