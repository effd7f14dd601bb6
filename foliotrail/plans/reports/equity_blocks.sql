SELECT portfolio_id, scope, arg_max(block, file_date) AS block
FROM {blocks_by_day}
WHERE file_date <= DATE '2022-12-15'
GROUP BY ALL
