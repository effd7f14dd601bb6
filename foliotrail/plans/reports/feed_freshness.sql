SELECT * EXCLUDE (as_of) FROM {freshness_by_day} WHERE as_of = DATE '2022-12-15'
