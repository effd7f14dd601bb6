SELECT portfolio_id, file_date, loan_value, -loan_diff_1 AS loan_reduction, loan_line AS message
FROM {loan_lines_by_day}
WHERE scope = 'Total' AND file_date <= DATE '2022-12-15'
QUALIFY file_date = max(file_date) OVER (PARTITION BY portfolio_id) AND loan_line IS NOT NULL
