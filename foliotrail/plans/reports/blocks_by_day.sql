-- The text block of every row of the scope history. Percentages are worked out in whole numbers.
WITH horizons AS (
    SELECT portfolio_id, scope, file_date, equity, unnest([1, 2, 3]) AS line,
           unnest(['daily', '5 bus day', '21 bus day']) AS horizon,
           unnest([equity_diff_1, equity_diff_5, equity_diff_21]) AS diff
    FROM {scope_history}
),
figures AS (
    SELECT *, abs(diff * 1000000)::HUGEINT AS numerator, nullif(abs((equity - diff) * 100)::HUGEINT, 0) AS base,
           numerator // base AS whole, 2 * (numerator % base) - base AS past_half,
           (whole + (past_half > 0 OR past_half = 0 AND whole % 2 = 1)::INTEGER)::DECIMAL(26, 0) * 0.01 AS points
    FROM horizons
)
SELECT portfolio_id, scope, file_date,
       scope || ' Equity:  '
       || coalesce(if(equity < 0, '-$', '$') || format('{:,}', round_even(abs(equity), 0)::BIGINT), 'n/a')
       || string_agg(
           chr(10) || '- ' || horizon || ' diff:  '
           || coalesce(if(diff < 0, '-$', '$') || format('{:,}', round_even(abs(diff), 0)::BIGINT), 'n/a') || ' ('
           || coalesce(
               if(sign(diff) * sign(equity - diff) < 0, '-', '') || regexp_replace(points::VARCHAR, '0$', '') || '%',
               'n/a'
           ) || ')',
           '' ORDER BY line
       ) AS block
FROM figures
GROUP BY portfolio_id, scope, file_date, equity
