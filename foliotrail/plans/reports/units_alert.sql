SELECT * EXCLUDE (file_date) FROM {units_lines_by_day} WHERE file_date = DATE '2022-12-15'
