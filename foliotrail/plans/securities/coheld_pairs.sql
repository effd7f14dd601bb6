WITH held AS (SELECT *, count(*) OVER (PARTITION BY code) AS holders FROM {held_codes})
SELECT a.code AS code_a, b.code AS code_b, count(*) AS holders_both, a.holders AS holders_a, b.holders AS holders_b,
       count(*) * (SELECT count(DISTINCT portfolio_id) FROM held) / (a.holders * b.holders) AS lift
FROM held a
JOIN held b ON a.portfolio_id = b.portfolio_id AND a.code < b.code
GROUP BY a.code, b.code, a.holders, b.holders
HAVING count(*) >= 3
