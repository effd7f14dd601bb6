SELECT portfolio_id, file_date, if(value_diff_1 > 0, 'gain', 'loss') AS direction,
       row_number() OVER (
           PARTITION BY portfolio_id, file_date, value_diff_1 > 0
           ORDER BY abs(value_diff_1) DESC, platform, code
       )::INTEGER AS place,
       platform, code, market_value, value_diff_1, value_ratio_1
FROM {position_history}
WHERE value_diff_1 <> 0
QUALIFY place <= 3
