WITH terms AS (
    SELECT * FROM {daily_loan_terms}
    WHERE file_date <= DATE '2022-12-15' AND loan_value IS NOT NULL AND interest_rate IS NOT NULL
),
days AS (
    SELECT portfolio_id, unnest(generate_series(min(file_date), max(file_date), INTERVAL 1 DAY))::DATE AS file_date
    FROM terms
    GROUP BY portfolio_id
),
accruals AS (
    SELECT portfolio_id, date_trunc('month', days.file_date)::DATE AS month_start, count(*) AS day_count,
           sum(loan_value::DOUBLE * interest_rate / 36500) AS accrued
    FROM days ASOF JOIN terms USING (portfolio_id, file_date)
    GROUP BY ALL
),
closings AS (
    SELECT portfolio_id, date_trunc('month', file_date)::DATE AS month_start,
           first(interest_charged ORDER BY file_date DESC, snapshot_name DESC, row_no)::DECIMAL(28, 2) AS total
    FROM interest_data
    WHERE file_date <= DATE '2022-12-15' AND interest_charged IS NOT NULL
    GROUP BY ALL
)
SELECT accruals.*, closings.total - earlier.total AS charged
FROM accruals
LEFT JOIN closings USING (portfolio_id, month_start)
LEFT JOIN closings earlier
    ON earlier.portfolio_id = accruals.portfolio_id AND earlier.month_start = accruals.month_start - INTERVAL 1 MONTH
