SELECT portfolio_id, measure_name, file_date,
       lag(file_date) OVER series AS previous_date,
       lag(measure_value) OVER series AS old_value,
       measure_value AS new_value,
       amount::DECIMAL(28, 2) - lag(amount) OVER series AS amount_change
FROM {last_summary_lines}
WHERE measure_name IS NOT NULL
WINDOW series AS (PARTITION BY portfolio_id, measure_name ORDER BY file_date)
QUALIFY previous_date IS NOT NULL AND old_value IS DISTINCT FROM new_value
