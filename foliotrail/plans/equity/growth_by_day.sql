-- The lender equity's annualised growth from inception to each later day, ties to even, in whole numbers.
WITH lender AS (
    SELECT portfolio_id, file_date, (equity * 100)::HUGEINT AS cents FROM {platform_history} WHERE platform = 'NAB'
),
fractions AS (
    SELECT portfolio_id, later.file_date, (later.cents - start.cents) * 100 * 365 * 100 AS numerator,
           nullif(start.cents * (later.file_date - start.file_date), 0) AS denominator,
           abs(numerator) // abs(denominator) AS whole,
           2 * (abs(numerator) % abs(denominator)) - abs(denominator) AS past_half
    FROM lender later
    JOIN lender start USING (portfolio_id)
    WHERE start.file_date = DATE '2022-09-12'
)
SELECT portfolio_id, file_date,
       (sign(numerator) * sign(denominator) * (whole + (past_half > 0 OR past_half = 0 AND whole % 2 = 1)::INTEGER))
           ::DECIMAL(26, 0) * 0.01 AS annualised_pct
FROM fractions
