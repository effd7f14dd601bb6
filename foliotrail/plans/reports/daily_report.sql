SELECT * FROM {report_backfill} WHERE as_of = DATE '2022-12-15'
