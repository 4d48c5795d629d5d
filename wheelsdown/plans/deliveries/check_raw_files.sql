SELECT file_name,
       CASE WHEN header IS NULL THEN 'empty'
            WHEN missing_columns != [] THEN 'missing_columns' ELSE 'ok' END AS status,
       missing_columns, record_count
FROM checked_files
WHERE file_name LIKE 'raw/%'
