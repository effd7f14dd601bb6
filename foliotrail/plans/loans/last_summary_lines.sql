-- The first line of each measure in the day's last summary, with its value read as an amount.
SELECT portfolio_id, file_date, measure_name, measure_value,
       try_cast(
           regexp_extract(translate(measure_value, '$,', ''), '^ *([+-]?([0-9]+\.?[0-9]*|\.[0-9]+)) *$', 1)
           AS DECIMAL(18, 2)
       ) AS amount
FROM summary_data
QUALIFY snapshot_name = max(snapshot_name) OVER (PARTITION BY portfolio_id, file_date)
    AND row_number() OVER (PARTITION BY portfolio_id, file_date, snapshot_name, measure_name ORDER BY row_no) = 1
