SELECT portfolio_id, table_name, max(file_date) AS latest_date FROM {capture_dates} GROUP BY ALL
