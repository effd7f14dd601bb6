-- Each portfolio and security that it has held.
SELECT DISTINCT portfolio_id, code FROM {open_lines} WHERE code IS NOT NULL AND units > 0
