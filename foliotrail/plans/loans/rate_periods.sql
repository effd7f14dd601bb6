WITH starts AS (
    SELECT portfolio_id, file_date, interest_rate,
           interest_rate - lag(interest_rate) OVER series AS rate_change,
           row_number() OVER series AS number,
           count(*) OVER (PARTITION BY portfolio_id) AS days
    FROM {daily_loan_terms}
    WHERE interest_rate IS NOT NULL
    WINDOW series AS (PARTITION BY portfolio_id ORDER BY file_date)
    QUALIFY rate_change IS DISTINCT FROM 0
)
SELECT portfolio_id, file_date AS valid_from, lead(file_date) OVER periods AS valid_to, interest_rate,
       rate_change, coalesce(lead(number) OVER periods, days + 1) - number AS observations
FROM starts
WINDOW periods AS (PARTITION BY portfolio_id ORDER BY file_date)
