WITH scopes AS (
    SELECT portfolio_id, scope, file_date AS as_of, block, rate_line, loan_line
    FROM {blocks_by_day}
    JOIN {loan_lines_by_day} USING (portfolio_id, scope, file_date)
),
items AS (
    SELECT portfolio_id, as_of,
           [status.message, '', lender.block,
            CASE WHEN lender.block IS NOT NULL THEN 'Annualised equity growth since inception 2022-09-12:  '
                || coalesce(regexp_replace(annualised_pct::VARCHAR, '0$', '') || '%', 'n/a') END,
            lender.rate_line, total.loan_line, '', units.message, '', broker.block, '', total.block] AS texts
    FROM {freshness_by_day} status
    ASOF LEFT JOIN (FROM scopes WHERE scope = 'NAB') lender USING (portfolio_id, as_of)
    ASOF LEFT JOIN (FROM scopes WHERE scope = 'CMC') broker USING (portfolio_id, as_of)
    ASOF LEFT JOIN (FROM scopes WHERE scope = 'Total') total USING (portfolio_id, as_of)
    LEFT JOIN (SELECT * RENAME (file_date AS as_of) FROM {growth_by_day}) USING (portfolio_id, as_of)
    LEFT JOIN (SELECT * RENAME (file_date AS as_of) FROM {units_lines_by_day}) units USING (portfolio_id, as_of)
)
SELECT portfolio_id, as_of, 'Daily portfolio report' AS subject,
       trim(
           regexp_replace(
               array_to_string([coalesce(item, '') FOR item IN texts], chr(10)), '\n{3,}', chr(10) || chr(10), 'g'
           ),
           chr(10)
       ) AS body
FROM items
