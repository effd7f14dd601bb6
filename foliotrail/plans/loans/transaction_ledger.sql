WITH listings AS (
    SELECT portfolio_id, txn_date, details, debit, credit, balance, snapshot_name, file_date,
           count(DISTINCT row_no) AS copies
    FROM loan_transactions
    WHERE coalesce(txn_date, details, debit) IS NOT NULL OR coalesce(credit, balance) IS NOT NULL
    GROUP BY ALL
)
SELECT portfolio_id, txn_date, details, debit, credit, balance,
       try_strptime(regexp_extract(txn_date, '^[0-9]{2}/[0-9]{2}/[0-9]{4}$'), '%d/%m/%Y')::DATE AS posted_on,
       try_cast(
           regexp_extract(translate(debit, '$,', ''), '^ *([+-]?([0-9]+\.?[0-9]*|\.[0-9]+)) *$', 1)
           AS DECIMAL(18, 2)
       ) AS debit_amount,
       max(copies) AS copies, min(file_date) AS first_seen, max(file_date) AS last_seen
FROM listings
GROUP BY ALL
