WITH steps AS (
    SELECT portfolio_id, file_date, lag(file_date) OVER series AS previous_date,
           loan_value::DECIMAL(28, 2) - lag(loan_value) OVER series AS loan_change
    FROM {daily_loan_terms}
    WHERE loan_value IS NOT NULL
    WINDOW series AS (PARTITION BY portfolio_id ORDER BY file_date)
)
SELECT steps.portfolio_id, file_date, previous_date, loan_change,
       coalesce(sum((coalesce(debit_amount, 0) - coalesce(credit, 0)) * copies), 0) AS posted,
       loan_change - posted AS unexplained
FROM steps
LEFT JOIN {transaction_ledger} ledger
    ON ledger.portfolio_id = steps.portfolio_id AND posted_on > previous_date AND posted_on <= file_date
GROUP BY steps.portfolio_id, file_date, previous_date, loan_change
HAVING unexplained <> 0
