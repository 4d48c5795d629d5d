WITH expected AS (
    SELECT DISTINCT split_part(file_name, '/', 2) AS batch, unnest(['train', 'test']) AS split
    FROM csv_lines
    WHERE regexp_full_match(file_name, 'processed/[^/]+/(train|test)\.csv')
), verdicts AS (
    SELECT *, CASE WHEN file_name IS NULL THEN 'missing_file'
                   WHEN missing_columns != [] THEN 'missing_columns'
                   WHEN record_count = 0 THEN 'empty' ELSE 'ok' END AS status
    FROM expected LEFT JOIN checked_files ON file_name = format('processed/{}/{}.csv', batch, split)
)
SELECT batch, split, status, coalesce(missing_columns, []) AS missing_columns,
       coalesce(record_count, 0) AS record_count,
       bool_and(status = 'ok') OVER (PARTITION BY batch) AS batch_passed
FROM verdicts
