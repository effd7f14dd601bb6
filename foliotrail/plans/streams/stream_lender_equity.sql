SELECT portfolio_id, file_date, market_value, loan_value, equity FROM {platform_history} WHERE platform = 'NAB'
