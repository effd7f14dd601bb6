WITH captured AS {capture_dates},
expected AS (
    SELECT table_name, portfolio_id,
           unnest(generate_series(min(file_date), DATE '2022-12-15', INTERVAL 1 DAY))::DATE AS file_date
    FROM captured
    GROUP BY table_name, portfolio_id
),
marked AS (
    SELECT expected.*, captured.file_date IS NULL AS missed,
           count(captured.file_date)
               OVER (PARTITION BY table_name, portfolio_id ORDER BY expected.file_date) AS captures
    FROM expected
    LEFT JOIN captured USING (table_name, portfolio_id, file_date)
    WHERE isodow(expected.file_date) <= 5
)
SELECT table_name, portfolio_id, min(file_date) AS gap_start, max(file_date) AS gap_end,
       count(*) AS missed_days, max(file_date) = DATE '2022-12-15' AS ongoing
FROM marked
WHERE missed
GROUP BY table_name, portfolio_id, captures
