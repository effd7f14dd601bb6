WITH trades AS (
    SELECT *, abs(units_change) AS size,
           sum(abs(units_change)) OVER (
               PARTITION BY portfolio_id, platform, code, units_change > 0 ORDER BY file_date
           ) AS through
    FROM {inferred_trades}
    QUALIFY min(units) OVER (PARTITION BY portfolio_id, platform, code) >= 0
),
matches AS (
    SELECT portfolio_id, platform, code, sale.file_date AS sell_date, parcel.file_date AS buy_date,
           least(sale.through, parcel.through)
               - greatest(sale.through - sale.size, parcel.through - parcel.size) AS units,
           parcel.price AS buy_price, sale.price AS sell_price
    FROM trades sale
    JOIN trades parcel USING (portfolio_id, platform, code)
    WHERE sale.units_change < 0 AND parcel.units_change > 0
)
SELECT *, round(units * (sell_price - buy_price), 2) AS gain FROM matches WHERE units > 0
