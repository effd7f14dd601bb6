SELECT portfolio_id, platform, file_date,
       CASE WHEN market_value > 0 THEN price_effect / market_value END AS period_return,
       100 * product(1 + coalesce(period_return, 0))
           OVER (PARTITION BY portfolio_id, platform ORDER BY file_date) AS growth_index
FROM {equity_attribution}
JOIN (SELECT * RENAME (file_date AS previous_date) FROM {platform_history})
    USING (portfolio_id, platform, previous_date)
