WITH held AS (
    SELECT portfolio_id, file_date, sum(market_value) AS market_value,
           count(*) FILTER (platform = 'NAB') AS lender_lines
    FROM {open_lines}
    GROUP BY ALL
)
SELECT portfolio_id, file_date,
       CASE WHEN terms.file_date IS NULL THEN 'no_loan'
            WHEN coalesce(lender_lines, 0) = 0 THEN 'no_lender_positions'
            WHEN loan_value IS NULL THEN 'unreadable_loan' END AS reason,
       coalesce(market_value, 0) AS market_value, loan_value
FROM held
FULL JOIN {daily_loan_terms} terms USING (portfolio_id, file_date)
WHERE reason IS NOT NULL
