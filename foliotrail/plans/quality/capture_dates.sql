-- The dates, up to the report date, on which each table has rows for a portfolio.
SELECT *
FROM (
    SELECT 'market_data' AS table_name, portfolio_id, file_date FROM market_data
    UNION SELECT 'broker_holdings', portfolio_id, file_date FROM broker_holdings
    UNION SELECT 'summary_data', portfolio_id, file_date FROM summary_data
    UNION SELECT 'loan_details', portfolio_id, file_date FROM loan_details
    UNION SELECT 'loan_transactions', portfolio_id, file_date FROM loan_transactions
    UNION SELECT 'interest_data', portfolio_id, file_date FROM interest_data
)
WHERE file_date <= DATE '2022-12-15'
