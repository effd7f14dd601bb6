WITH held AS (SELECT * FROM {position_history} WHERE file_date = DATE '2022-12-15' AND market_value IS NOT NULL),
moves AS (
    SELECT code, file_date AS scenario, price_return FROM {consensus_prices}
    WHERE file_date <= DATE '2022-12-15' AND price_return IS NOT NULL
),
losses AS (
    SELECT portfolio_id, scenario, sum(market_value) AS market_value,
           -sum(market_value * coalesce(price_return, 0)) AS loss
    FROM held
    LEFT JOIN (SELECT DISTINCT scenario FROM moves) ON true
    LEFT JOIN moves USING (code, scenario)
    GROUP BY ALL
),
tails AS (
    SELECT portfolio_id, market_value, count(scenario) AS scenarios,
           list(loss ORDER BY loss DESC)[1:(count(scenario) + 19) // 20] AS worst
    FROM losses
    GROUP BY portfolio_id, market_value
)
SELECT portfolio_id, market_value, scenarios, worst[-1] AS value_at_risk, list_avg(worst) AS expected_shortfall
FROM tails
