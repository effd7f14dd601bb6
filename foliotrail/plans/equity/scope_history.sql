-- The platforms' and the totals' histories in one table.
SELECT * RENAME (platform AS scope) FROM {platform_history}
UNION ALL BY NAME
SELECT *, 'Total' AS scope FROM {portfolio_history}
