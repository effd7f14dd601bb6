-- Each portfolio's status on every weekday from inception to the report date.
WITH dates AS (
    SELECT 'market' AS feed, portfolio_id, file_date FROM market_data
    UNION SELECT 'summary', portfolio_id, file_date FROM summary_data
    UNION SELECT 'loan', portfolio_id, file_date FROM loan_details
    UNION SELECT 'broker', portfolio_id, file_date FROM broker_holdings
),
calendar AS (
    SELECT unnest(generate_series(DATE '2022-09-12', DATE '2022-12-15', INTERVAL 1 DAY))::DATE AS as_of
),
newest AS (
    SELECT portfolio_id, as_of, max(file_date) FILTER (feed = 'market') AS market_date,
           max(file_date) FILTER (feed = 'summary') AS summary_date, max(file_date) FILTER (feed = 'loan') AS loan_date
    FROM dates JOIN calendar ON file_date <= as_of
    WHERE isodow(as_of) <= 5
    GROUP BY ALL
)
SELECT *,
       CASE WHEN market_date IS NOT NULL AND summary_date IS NOT NULL AND loan_date IS NOT NULL
            THEN least(market_date, summary_date, loan_date) END AS complete_through,
       complete_through IS NOT DISTINCT FROM as_of AS up_to_date,
       CASE WHEN up_to_date THEN 'Data up to date for today: ' || as_of
            ELSE 'ERROR - data out of date, most recent date: ' || coalesce(complete_through::VARCHAR, 'n/a')
                 || ', todays date: ' || as_of END AS message
FROM newest
