WITH quoted AS (
    SELECT code, file_date, price AS quote FROM {open_lines}
    WHERE code IS NOT NULL AND price > 0 AND isodow(file_date) <= 5
),
medians AS (
    SELECT code, file_date, count(*) AS quotes, list(quote ORDER BY quote)[(count(*) + 1) // 2] AS price
    FROM quoted
    GROUP BY code, file_date
)
SELECT code, file_date, quotes, price, count(*) FILTER (abs(quote - price) * 20 > price) AS outliers,
       (price - lag(price) OVER series) / lag(price) OVER series AS price_return
FROM medians
JOIN quoted USING (code, file_date)
GROUP BY code, file_date, quotes, price
WINDOW series AS (PARTITION BY code ORDER BY file_date)
