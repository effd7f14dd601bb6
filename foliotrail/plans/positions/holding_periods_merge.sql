SELECT portfolio_id, platform, code, file_date AS valid_from,
       lead(file_date) OVER (PARTITION BY portfolio_id, platform, code ORDER BY file_date) AS valid_to,
       units, valid_to IS NULL AS is_current
FROM {inferred_trades}
QUALIFY units <> 0
