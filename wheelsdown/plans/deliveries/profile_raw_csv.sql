SELECT file_name, column_name, count(*) AS record_count,
       count(*) - count(text) AS missing_count, count(*) FILTER (malformed) AS malformed_count
FROM csv_fields
WHERE file_name LIKE 'raw/%'
GROUP BY ALL
