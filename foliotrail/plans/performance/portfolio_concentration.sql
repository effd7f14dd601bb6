WITH weights AS (
    SELECT portfolio_id, file_date, code, sum(market_value) AS worth,
           worth / sum(worth) OVER (PARTITION BY portfolio_id, file_date) AS weight
    FROM {position_history}
    GROUP BY portfolio_id, file_date, code
    HAVING worth > 0
)
SELECT portfolio_id, file_date, count(*) AS holdings, sum(worth) AS market_value,
       first(code ORDER BY worth DESC, code) AS top_code, max(weight) AS top_weight,
       list_sum(max(weight, 5)) AS top5_weight, sum(weight * weight) AS herfindahl
FROM weights
GROUP BY ALL
