WITH days AS (
    SELECT portfolio_id, file_date, count(*) AS line_count,
           list([code, units::VARCHAR, price::VARCHAR, market_value::VARCHAR]
                ORDER BY code, units, price, market_value) AS lines
    FROM {open_lines}
    WHERE platform = 'NAB' AND isodow(file_date) <= 5
    GROUP BY ALL
),
runs AS (
    SELECT *, row_number() OVER (PARTITION BY portfolio_id ORDER BY file_date)
              - row_number() OVER (PARTITION BY portfolio_id, lines ORDER BY file_date) AS run
    FROM days
)
SELECT portfolio_id, min(file_date) AS first_date, max(file_date) AS last_date, count(*) AS observations, line_count
FROM runs
GROUP BY portfolio_id, lines, line_count, run
HAVING count(*) >= 3
