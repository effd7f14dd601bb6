SELECT portfolio_id, min(file_date) AS start_date, max(file_date) AS end_date, count(*) AS observations,
       max(shortfall) AS max_shortfall, cured_on
FROM (
    SELECT *,
           min(file_date) FILTER (shortfall <= 0) OVER (PARTITION BY portfolio_id ORDER BY file_date DESC) AS cured_on
    FROM {loan_cover}
)
WHERE shortfall > 0
GROUP BY portfolio_id, cured_on
