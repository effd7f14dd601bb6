SELECT portfolio_id, file_date, platform, row_no, code, market_value, expected::DOUBLE AS expected_value
FROM (SELECT *, units::DECIMAL(38, 4) * price * fx_rate AS expected FROM {open_lines})
WHERE abs(market_value - expected) > 1
