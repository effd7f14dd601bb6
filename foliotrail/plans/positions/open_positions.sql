SELECT portfolio_id, file_date, platform, row_no, code, units, price, market_value,
       row_number() OVER (
           PARTITION BY portfolio_id
           ORDER BY file_date, market_value NULLS LAST, platform, code NULLS LAST, row_no
       ) AS seq
FROM {open_lines}
