WITH days AS (
    SELECT portfolio_id, file_date, equity, max(equity) OVER (PARTITION BY portfolio_id ORDER BY file_date) AS peak
    FROM {portfolio_history}
),
troughs AS (
    SELECT portfolio_id, peak - equity AS max_drawdown, if(peak > equity, peak, NULL) AS lost_peak,
           if(peak > equity, file_date, NULL) AS trough_date
    FROM days
    QUALIFY row_number() OVER (PARTITION BY portfolio_id ORDER BY peak - equity DESC, file_date) = 1
)
SELECT portfolio_id, max_drawdown, CASE WHEN lost_peak > 0 THEN max_drawdown / lost_peak END AS drawdown_ratio,
       min(file_date) FILTER (equity = lost_peak) AS peak_date, trough_date,
       min(file_date) FILTER (file_date > trough_date AND equity >= lost_peak) AS recovery_date
FROM troughs
JOIN days USING (portfolio_id)
GROUP BY portfolio_id, max_drawdown, lost_peak, trough_date
