-- Each day's message on new and changed positions.
SELECT portfolio_id, file_date, count(*) AS line_count,
       string_agg(
           'Units ' || if(units_diff_1 < 0, 'removed', 'added') || ' today  ' || code || ':  '
           || coalesce(rtrim(rtrim(units::VARCHAR, '0'), '.'), 'n/a') || ' (' || if(units_diff_1 > 0, '+', '')
           || coalesce(rtrim(rtrim(units_diff_1::VARCHAR, '0'), '.'), 'new') || ')',
           chr(10) ORDER BY market_value NULLS LAST, platform, code
       ) AS message
FROM {position_history}
WHERE units_diff_1 IS DISTINCT FROM 0
GROUP BY ALL
