SELECT * EXCLUDE (arrival_delayed) FROM csv_records WHERE file_name LIKE 'raw/%'
