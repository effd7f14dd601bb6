WITH steps AS (
    SELECT *, lag(file_date) OVER series AS previous_date, lag(loan_value) OVER series - loan_value AS loan_effect
    FROM {platform_history}
    WINDOW series AS (PARTITION BY portfolio_id, platform ORDER BY file_date)
    QUALIFY previous_date IS NOT NULL
),
valued AS (
    SELECT portfolio_id, platform, code, file_date, (units * 10000)::HUGEINT AS parts,
           (market_value * 100)::HUGEINT AS cents
    FROM {position_history}
    WHERE market_value IS NOT NULL AND units <> 0
),
effects AS (
    SELECT portfolio_id, platform, file_date,
           sum(
               sign(earlier.parts * later.cents) * sign(later.parts)
               * ((2 * abs(earlier.parts * later.cents) + abs(later.parts)) // (2 * abs(later.parts)))
               - earlier.cents
           )::DECIMAL(26, 0) * 0.01 AS effect
    FROM steps
    JOIN valued later USING (portfolio_id, platform, file_date)
    JOIN (SELECT * RENAME (file_date AS previous_date) FROM valued) earlier
        USING (portfolio_id, platform, code, previous_date)
    GROUP BY ALL
)
SELECT portfolio_id, platform, file_date, previous_date, coalesce(effect, 0) AS price_effect,
       value_diff_1 - price_effect AS trade_effect, loan_effect, equity_diff_1 AS equity_change
FROM steps
LEFT JOIN effects USING (portfolio_id, platform, file_date)
