SELECT portfolio_id, platform, file_date, coalesce(sum(market_value), 0)::DECIMAL(28, 2) AS market_value
FROM {open_lines}
GROUP BY ALL
