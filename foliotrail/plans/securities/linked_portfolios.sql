WITH RECURSIVE listings AS (SELECT DISTINCT portfolio_id, nullif(account_number, '') AS account FROM broker_holdings),
reachable AS (
    SELECT portfolio_id, portfolio_id AS other FROM listings
    UNION
    SELECT reachable.portfolio_id, far.portfolio_id
    FROM reachable
    JOIN listings near ON near.portfolio_id = reachable.other
    JOIN listings far ON far.account = near.account
),
members AS (SELECT portfolio_id, min(other) AS group_id FROM reachable GROUP BY portfolio_id),
sizes AS (
    SELECT group_id, count(DISTINCT portfolio_id) AS group_size, count(DISTINCT account) AS group_accounts
    FROM members
    JOIN listings USING (portfolio_id)
    GROUP BY group_id
)
SELECT portfolio_id, group_id, group_size, group_accounts FROM members JOIN sizes USING (group_id)
