SELECT portfolio_id, file_date, lag(file_date) OVER series AS previous_date, loan_value,
       lag(loan_value) OVER series - loan_value::DECIMAL(28, 2) AS loan_reduction
FROM {daily_loan_terms}
WHERE loan_value IS NOT NULL
WINDOW series AS (PARTITION BY portfolio_id ORDER BY file_date)
QUALIFY loan_reduction <> 0
