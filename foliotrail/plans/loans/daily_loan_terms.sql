WITH rates AS (
    SELECT portfolio_id, file_date,
           try_cast(
               regexp_extract(translate(interest_rate, '%,', ''), '^ *([+-]?([0-9]+\.?[0-9]*|\.[0-9]+)) *$', 1)
               AS DECIMAL(9, 4)
           ) AS interest_rate
    FROM loan_details
    QUALIFY row_number() OVER (PARTITION BY portfolio_id, file_date ORDER BY snapshot_name DESC, row_no) = 1
)
SELECT portfolio_id, file_date, amount AS loan_value, interest_rate
FROM {last_summary_lines}
LEFT JOIN rates USING (portfolio_id, file_date)
WHERE measure_name = 'Loan Value'
