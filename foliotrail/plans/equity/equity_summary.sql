SELECT portfolio_id, scope, file_date, equity, equity_diff_1, equity_diff_5, equity_diff_21,
       equity_ratio_1, equity_ratio_5, equity_ratio_21
FROM {scope_history}
WHERE file_date <= DATE '2022-12-15'
QUALIFY file_date = max(file_date) OVER (PARTITION BY portfolio_id, scope)
