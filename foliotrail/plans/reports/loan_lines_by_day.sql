-- The rate and loan lines that each row of the scope history would raise.
SELECT *,
       CASE WHEN scope = 'NAB' AND rate_diff_1 <> 0 THEN
           'Interest rate has ' || if(rate_diff_1 > 0, 'increased', 'decreased') || ' by:  '
           || rtrim(rtrim(abs(rate_diff_1)::VARCHAR, '0'), '.') || '%' END AS rate_line,
       CASE WHEN loan_diff_1 <> 0 THEN
           'Loan amount ' || if(loan_diff_1 > 0, 'increased', 'reduced') || ' by:  $'
           || format('{:,}', round_even(abs(loan_diff_1), 0)::BIGINT) END AS loan_line
FROM {scope_history}
