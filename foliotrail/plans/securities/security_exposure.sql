WITH stakes AS (
    SELECT code, file_date, portfolio_id, coalesce(sum(units), 0) AS held, coalesce(sum(market_value), 0) AS worth
    FROM {open_lines}
    WHERE code IS NOT NULL
    GROUP BY ALL
)
SELECT code, file_date, count(*) AS holders, sum(held) AS units, sum(worth) AS market_value,
       sum(worth) / nullif(sum(sum(worth)) OVER (PARTITION BY file_date), 0) AS book_share,
       first(portfolio_id ORDER BY worth DESC, portfolio_id) AS top_holder, max(worth) AS top_holder_value
FROM stakes
GROUP BY code, file_date
