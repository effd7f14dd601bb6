-- Every holdings line of both platforms once, from all snapshots.
SELECT DISTINCT portfolio_id, 'NAB' AS platform, file_date, snapshot_name, row_no, code, units, price,
       market_value, 1::DECIMAL(18, 6) AS fx_rate, security_value
FROM market_data
UNION ALL
SELECT DISTINCT portfolio_id, 'CMC', file_date, snapshot_name, row_no, code, units, price,
       market_value, fx_rate, NULL
FROM broker_holdings
