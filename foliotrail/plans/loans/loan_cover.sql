-- The days on which both the loan and the security value behind it are known.
SELECT portfolio_id, file_date, loan_value - cover AS shortfall
FROM (SELECT portfolio_id, file_date, sum(security_value) AS cover FROM {open_lines} GROUP BY ALL)
JOIN {daily_loan_terms} USING (portfolio_id, file_date)
WHERE shortfall IS NOT NULL
