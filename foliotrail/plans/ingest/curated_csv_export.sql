SELECT portfolio_id,
       row_number() OVER (PARTITION BY portfolio_id ORDER BY file_date, snapshot_name, row_no) - 1 AS line_index,
       nullif(code, '') AS code, nullif(security_name, '') AS security_name, units, price, market_value,
       nullif(security_ratio, '') AS security_ratio, security_value, file_date
FROM (SELECT DISTINCT * FROM market_data)
