SELECT portfolio_id, file_date, 'rate' AS kind, platform AS scope, '' AS code,
       interest_rate::DECIMAL(28, 4) AS new_value, rate_diff_1::DECIMAL(28, 4) AS change
FROM {platform_history}
WHERE platform = 'NAB' AND rate_diff_1 <> 0
UNION ALL
SELECT portfolio_id, file_date, 'loan', 'Total', '', loan_value::DECIMAL(28, 4), loan_diff_1::DECIMAL(28, 4)
FROM {portfolio_history}
WHERE loan_diff_1 <> 0
UNION ALL
SELECT portfolio_id, file_date, 'units', platform, code, units, units_diff_1::DECIMAL(28, 4)
FROM {position_history}
WHERE units_diff_1 IS DISTINCT FROM 0
