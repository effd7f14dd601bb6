WITH moves AS (
    SELECT portfolio_id, file_date, equity_ratio_1 AS own FROM {portfolio_history}
    WHERE isodow(file_date) <= 5 AND equity_ratio_1 IS NOT NULL
),
medians AS (SELECT file_date, list(own ORDER BY own)[(count(*) + 1) // 2] AS typical FROM moves GROUP BY file_date)
SELECT portfolio_id, count(*) AS observations,
       CASE WHEN min(typical) < max(typical) THEN regr_intercept(own, typical) END AS alpha,
       CASE WHEN min(typical) < max(typical) THEN regr_slope(own, typical) END AS beta
FROM moves
JOIN medians USING (file_date)
GROUP BY portfolio_id
HAVING count(*) >= 21
