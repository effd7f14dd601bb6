SELECT portfolio_id, file_date, interest_rate, rate_diff_1 AS rate_change, rate_line AS message
FROM {loan_lines_by_day}
WHERE scope = 'NAB' AND file_date <= DATE '2022-12-15'
QUALIFY file_date = max(file_date) OVER (PARTITION BY portfolio_id) AND rate_line IS NOT NULL
