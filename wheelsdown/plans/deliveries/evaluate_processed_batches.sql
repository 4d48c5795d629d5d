WITH scored AS (
    SELECT file_name, prediction, arrival_delayed
    FROM csv_records
    JOIN (SELECT file_name, id AS line_no, prediction
          FROM scores JOIN serving_model USING (model_id) WHERE source = 'record')
        USING (file_name, line_no)
    WHERE arrival_delayed IN (0, 1)
      AND COLUMNS(* EXCLUDE (arrival_delay, cancelled, diverted)) IS NOT NULL
)
SELECT split_part(file_name, '/', 2) AS batch,
       record_count - count(prediction) AS skipped_rows, count(prediction) AS test_rows,
       count(*) FILTER (prediction = 1 AND arrival_delayed = 1) AS tp,
       count(*) FILTER (prediction = 1 AND arrival_delayed = 0) AS fp,
       count(*) FILTER (prediction = 0 AND arrival_delayed = 1) AS fn,
       count(*) FILTER (prediction = 0 AND arrival_delayed = 0) AS tn,
       (tp + tn) / greatest(tp + fp + fn + tn, 1) AS accuracy,
       tp / greatest(tp + fp, 1) AS "precision",
       tp / greatest(tp + fn, 1) AS recall,
       2 * tp / greatest(2 * tp + fp + fn, 1) AS f1
FROM checked_files LEFT JOIN scored USING (file_name)
WHERE missing_columns = [] AND regexp_full_match(file_name, 'processed/[^/]+/test\.csv')
GROUP BY file_name, record_count
