WITH punctual_market AS (FROM market_data WHERE timezone('UTC', loaded_at) <= file_date + TIME '06:40'),
punctual_broker AS (FROM broker_holdings WHERE timezone('UTC', loaded_at) <= file_date + TIME '06:40'),
punctual_summary AS (FROM summary_data WHERE timezone('UTC', loaded_at) <= file_date + TIME '06:40'),
reported AS (
    WITH market_data AS (FROM punctual_market),
    broker_holdings AS (FROM punctual_broker),
    summary_data AS (FROM punctual_summary)
    FROM {portfolio_history}
)
SELECT portfolio_id, file_date, reported.equity AS reported_equity, settled.equity AS final_equity,
       settled.equity - reported.equity AS restated_by
FROM reported
FULL JOIN {portfolio_history} settled USING (portfolio_id, file_date)
WHERE reported.equity IS DISTINCT FROM settled.equity
