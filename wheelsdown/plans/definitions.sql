-- Definitions that the reference SQL of the queries shares. A query evaluates only those it uses.
WITH
usable_flights AS (
    SELECT *, (arrival_delay > 15)::INT AS arrival_delayed
    FROM flights
    WHERE cancelled = 0 AND diverted = 0 AND NOT isnan(arrival_delay)
      AND COLUMNS('^(flight_month|flight_day|day_of_week|airline|.*_airport|scheduled_.*|distance)$')
          IS NOT NULL
),

-- CSV files
content_lines AS (
    SELECT file_name, line_no,
           line_no = min(line_no) OVER (PARTITION BY file_name) AS is_header,
           [if(field LIKE '"%', replace(field[2:-2], '""', '"'), field)
            FOR field IN regexp_extract_all(
                if(is_header, regexp_replace(line_text, '^\x{FEFF}', ''), line_text) || ',',
                '("(?:[^"]|"")*"|[^,]*),', 1)] AS fields
    FROM csv_lines
    WHERE regexp_matches(line_text, '[^ \t]')
),
csv_files AS (
    SELECT file_name,
           any_value(fields) FILTER (is_header) AS header,
           count(*) FILTER (NOT is_header) AS record_count,
           ['MONTH', 'DAY', 'DAY_OF_WEEK', 'AIRLINE', 'ORIGIN_AIRPORT', 'DESTINATION_AIRPORT',
            'SCHEDULED_DEPARTURE', 'SCHEDULED_ARRIVAL', 'DISTANCE']
           || if(file_name LIKE 'raw/%', ['ARRIVAL_DELAY', 'CANCELLED', 'DIVERTED'],
                 ['ARRIVAL_DELAYED']) AS required
    FROM (SELECT DISTINCT file_name FROM csv_lines) LEFT JOIN content_lines USING (file_name)
    GROUP BY file_name
),
checked_files AS (
    SELECT *, list_sort([name FOR name IN required IF NOT list_contains(coalesce(header, []), name)])
              AS missing_columns
    FROM csv_files
),
csv_fields AS (
    SELECT file_name, line_no, column_name,
           fields[list_position(header, column_name)] AS token,
           if(token IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', '-NaN', '-nan', 'null', 'NULL',
                        'None', '<NA>', '#NA', '#N/A', '#N/A N/A', '1.#IND', '-1.#IND',
                        '1.#QNAN', '-1.#QNAN'), NULL, token) AS text,
           if(regexp_full_match(text, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *'),
              try_cast(trim(text) AS DOUBLE), NULL) AS number,
           regexp_extract(text, '^[ +-]*(\d*)', 1) AS units,
           coalesce(try_cast(regexp_extract(text, '[eE](\S+)', 1) AS INT), 0) AS power,
           substr(units || regexp_extract(text, '\.(\d*)', 1), 1 + greatest(0, length(units) + power))
               AS behind_point,
           text IS NOT NULL AND column_name NOT LIKE '%AIR%' AND (
               number IS NULL OR column_name != 'ARRIVAL_DELAY'
               AND (trim(behind_point, '0') != '' OR number NOT BETWEEN -2147483648 AND 2147483647)
           ) AS malformed
    FROM content_lines JOIN checked_files USING (file_name), unnest(required) AS _(column_name)
    WHERE NOT is_header AND missing_columns = []
),
csv_records AS (
    SELECT file_name, line_no,
           numbers['MONTH']::INT AS flight_month,
           numbers['DAY']::INT AS flight_day,
           numbers['DAY_OF_WEEK']::INT AS day_of_week,
           texts['AIRLINE'] AS airline,
           texts['ORIGIN_AIRPORT'] AS origin_airport,
           texts['DESTINATION_AIRPORT'] AS destination_airport,
           numbers['SCHEDULED_DEPARTURE']::INT AS scheduled_departure,
           numbers['SCHEDULED_ARRIVAL']::INT AS scheduled_arrival,
           numbers['DISTANCE']::INT AS distance,
           numbers['ARRIVAL_DELAY'] AS arrival_delay,
           numbers['CANCELLED']::INT AS cancelled,
           numbers['DIVERTED']::INT AS diverted,
           numbers['ARRIVAL_DELAYED']::INT AS arrival_delayed
    FROM (SELECT file_name, line_no,
                 map(list(column_name), list(text)) AS texts,
                 map(list(column_name), list(number)) AS numbers
          FROM csv_fields GROUP BY ALL HAVING NOT bool_or(malformed))
),

-- Raw request bodies
body_entries AS (
    SELECT body_id, key, arg_max(type, id) AS type, arg_max(coalesce(value ->> '$', ''), id) AS text
    FROM request_bodies, json_each(if(json_valid(body_text), body_text, '{}'))
    GROUP BY ALL
),
field_rules(place, field, key, is_code, low, high) AS (
    VALUES (1, 'flight_month', 'month', false, 1, 12),
           (2, 'flight_day', 'day', false, 1, 31),
           (3, 'day_of_week', 'day_of_week', false, 1, 7),
           (4, 'airline', 'airline', true, 2, 5),
           (5, 'origin_airport', 'origin_airport', true, 3, 5),
           (6, 'destination_airport', 'destination_airport', true, 3, 5),
           (7, 'scheduled_departure', 'scheduled_departure', false, 0, 2359),
           (8, 'scheduled_arrival', 'scheduled_arrival', false, 0, 2359),
           (9, 'distance', 'distance', false, 1, 10000)
),
readable_bodies AS (
    SELECT body_id FROM request_bodies
    WHERE json_type(if(json_valid(body_text), body_text, NULL)) = 'OBJECT'
),
body_fields AS (
    SELECT body_id, field, type IS NULL AS absent,
           if(is_code AND type = 'VARCHAR', text, NULL) AS code,
           CASE WHEN is_code THEN NULL
                WHEN type = 'BOOLEAN' THEN (text = 'true')::BIGINT
                WHEN regexp_full_match(text, ' *[+-]?\d+(\.0+)? *')
                    THEN try_cast(split_part(trim(text), '.', 1) AS BIGINT)
           END AS number
    FROM (FROM readable_bodies, field_rules) LEFT JOIN body_entries USING (body_id, key)
),

-- The request rules, applied alike to calls, raw bodies and flights
calls AS (SELECT DISTINCT * FROM api_requests),
typed_requests AS NOT MATERIALIZED (
    SELECT 'call' AS source, request_id AS id, * FROM calls WHERE route = '/predict'
    UNION ALL BY NAME
    SELECT 'flight' AS source, row_id AS id, * FROM usable_flights
),
request_fields AS NOT MATERIALIZED (
    SELECT source, id, field,
           [NULL, NULL, NULL, airline, origin_airport, destination_airport][place] AS code,
           [flight_month, flight_day, day_of_week, NULL, NULL, NULL,
            scheduled_departure, scheduled_arrival, distance][place]::BIGINT AS number
    FROM typed_requests, field_rules
    UNION ALL
    SELECT 'body', body_id, field, code, number FROM body_fields
),
judged_fields AS NOT MATERIALIZED (
    SELECT *,
           upper(replace(regexp_replace(code,
               '^[\t-\r\x1c-\x1f\x85\p{Z}]+|[\t-\r\x1c-\x1f\x85\p{Z}]+$', '', 'g'), 'ß', 'SS')) AS cleaned,
           CASE WHEN code IS NULL AND number IS NULL THEN 'missing'
                WHEN length(code) < low THEN 'string_too_short'
                WHEN length(code) > high THEN 'string_too_long'
                WHEN NOT regexp_full_match(cleaned, '[\p{L}\p{N}]+') THEN 'not_alphanumeric'
                WHEN number < low THEN if(field = 'distance', 'greater_than', 'greater_than_equal')
                WHEN number > high THEN 'less_than_equal'
                WHEN field LIKE 'scheduled%' AND number % 100 > 59 THEN 'bad_minutes'
           END AS rule
    FROM request_fields JOIN field_rules USING (field)
),
judged_requests AS NOT MATERIALIZED (
    SELECT source, id,
           numbers[1] AS flight_month, numbers[2] AS flight_day, numbers[3] AS day_of_week,
           codes[4] AS airline, codes[5] AS origin_airport, codes[6] AS destination_airport,
           numbers[7] AS scheduled_departure, numbers[8] AS scheduled_arrival,
           numbers[9] AS distance,
           CASE WHEN failing > 0 THEN 'field'
                WHEN origin_airport = destination_airport THEN 'same_airports'
                WHEN flight_day > [31, 29, 31, 30, 31, 30, 31, 31, 30, 31, 30, 31][flight_month]
                    THEN 'day_not_in_month'
           END AS rejection,
           if(distance > 5000, ['distance>5000'], [])
           || if(scheduled_departure < 300, ['scheduled_departure<300'], [])
           || if(scheduled_departure > 2300, ['scheduled_departure>2300'], []) AS anomaly_reasons
    FROM (SELECT source, id, count(rule) AS failing,
                 list(number ORDER BY place) AS numbers, list(cleaned ORDER BY place) AS codes
          FROM judged_fields GROUP BY ALL)
),
judged_calls AS (
    SELECT request_id, received_at, received_at::DATE AS call_date, stored_at, server_id, route,
           fault, latency_ms, judged.* EXCLUDE (source, id),
           id IS NOT NULL AND rejection IS NULL AS valid
    FROM calls LEFT JOIN (FROM judged_requests WHERE source = 'call') AS judged ON id = request_id
),
valid_requests AS (
    SELECT *,
           (count(*) OVER recent)::INT AS window_size,
           if(window_size = 20, (sum(distance) OVER recent)::DOUBLE / 20, NULL) AS window_mean,
           abs(window_mean - 800) / 800 AS drift_score,
           coalesce(drift_score >= 0.35::DOUBLE, false) AS drift_detected
    FROM judged_calls
    WHERE valid
    WINDOW recent AS (PARTITION BY server_id ORDER BY received_at, request_id ROWS 19 PRECEDING)
),
counted_calls AS (
    SELECT request_id, server_id, received_at,
           1 AS requests_total,
           (valid AND fault IS NULL)::INT AS predictions_total,
           (route = '/predict' AND NOT valid)::INT AS validation_errors_total,
           CASE WHEN NOT valid OR fault IS NULL THEN 0
                WHEN fault = 'predict_failed' THEN 2 ELSE 1 END AS internal_errors_total,
           (valid AND anomaly_reasons != [])::INT AS anomalies_total,
           (request_id IN (SELECT request_id FROM valid_requests WHERE drift_detected))::INT
               AS drift_alerts_total
    FROM judged_calls
),

-- Models and their scores
serving_model AS (
    SELECT coalesce(max(model_id) FILTER (stage = 'published'),
                    max(model_id) FILTER (stage = 'candidate')) AS model_id
    FROM stored_models
),
newest_candidate AS (SELECT max(model_id) AS model_id FROM stored_models WHERE stage = 'candidate'),
scorable AS NOT MATERIALIZED (
    SELECT 'test' AS source, row_id AS id, * FROM test_flights
    UNION ALL BY NAME SELECT 'flight' AS source, row_id AS id, * FROM flights
    UNION ALL BY NAME SELECT 'record' AS source, line_no AS id, * FROM csv_records
    UNION ALL BY NAME SELECT * FROM judged_requests WHERE source != 'flight' AND rejection IS NULL
),
model_inputs AS NOT MATERIALIZED (
    SELECT source, file_name, id,
           unnest(['airline', 'origin_airport', 'destination_airport', 'intercept', 'flight_month',
                   'flight_day', 'day_of_week', 'scheduled_departure', 'scheduled_arrival',
                   'distance']) AS feature,
           unnest([airline, origin_airport, destination_airport, '', '', '', '', '', '', ''])
               AS category,
           unnest([1, 1, 1, 1, flight_month, flight_day, day_of_week, scheduled_departure,
                   scheduled_arrival, distance]) AS amount
    FROM scorable
),
scores AS NOT MATERIALIZED (
    SELECT source, file_name, id, model_id,
           coalesce(sum(weight * (amount - center) / if(spread = 0, 1, spread) ORDER BY feature), 0) AS z,
           1 / (1 + exp(least(-z, 700))) AS probability,
           (probability > 0.5)::INT AS prediction,
           count(*) FILTER (feature LIKE '%air%' AND weight IS NULL)::INT AS unknown_codes
    FROM (FROM model_inputs, stored_models) LEFT JOIN model_terms USING (model_id, feature, category)
    GROUP BY source, file_name, id, model_id
),
scored_tests AS (
    SELECT * FROM test_flights JOIN (FROM scores WHERE source = 'test') ON id = row_id
),
served_flights AS (
    SELECT id AS row_id, * FROM scores JOIN serving_model USING (model_id) WHERE source = 'flight'
),
request_scores AS (SELECT id AS request_id, * FROM scores WHERE source = 'call'),
served_requests AS (
    SELECT * FROM valid_requests JOIN request_scores USING (request_id) JOIN serving_model USING (model_id)
),

-- What the fit learns from the training set
training_codes AS (
    SELECT feature, category, count(*) AS row_count,
           (row_number() OVER (PARTITION BY feature ORDER BY category) - 1)::INT AS category_index,
           (row_number() OVER (ORDER BY any_value(place), category) - 1)::INT AS column_index
    FROM train_flights UNPIVOT (category FOR feature IN (airline, origin_airport, destination_airport))
    JOIN field_rules ON field = feature
    GROUP BY feature, category
),
set_numbers AS (
    SELECT split, row_id, feature, amount
    FROM (SELECT 'train' AS split, * FROM train_flights UNION ALL SELECT 'test', * FROM test_flights)
    UNPIVOT (amount FOR feature IN (flight_month, flight_day, day_of_week, scheduled_departure,
                                    scheduled_arrival, distance))
),
training_numbers AS (
    SELECT feature, count(*) AS row_count, avg(amount) AS center, stddev_pop(amount) AS spread
    FROM set_numbers WHERE split = 'train' GROUP BY feature
),
scaled_numbers AS (
    SELECT split, row_id, feature, (amount - center) / if(spread = 0, 1, spread) AS scaled
    FROM set_numbers JOIN training_numbers USING (feature)
),

-- The service's log and the tracked runs
log_lines AS (
    SELECT *, if(json_valid(log_text), log_text, NULL)::JSON AS entry,
           if((entry ->> '$.event') IN ('prediction_success', 'validation_error', 'http_error',
                  'internal_server_error', 'point_anomaly_detected', 'drift_detected'),
              entry ->> '$.event', NULL) AS event,
           if(json_type(entry, '$.path') = 'VARCHAR', entry ->> '$.path', NULL) AS path,
           try_cast((entry -> '$.status_code')::VARCHAR AS DOUBLE) AS status_number,
           try_cast((entry -> '$.prediction')::VARCHAR AS DOUBLE) AS predicted_number,
           if(status_number % 1 = 0, try_cast(status_number AS INT), NULL) AS status_code,
           if(predicted_number % 1 = 0, try_cast(predicted_number AS INT), NULL) AS prediction,
           try_cast((entry -> '$.probability')::VARCHAR AS DOUBLE) AS probability,
           try_cast((entry -> '$.latency_ms')::VARCHAR AS DOUBLE) AS latency_ms,
           try_cast((entry -> '$.window_mean')::VARCHAR AS DOUBLE) AS window_mean,
           try_cast((entry -> '$.drift_score')::VARCHAR AS DOUBLE) AS drift_score,
           if(json_type(entry, '$.reasons') = 'ARRAY'
              AND list_has_all(['VARCHAR', 'NULL'], json_type(entry, '$.reasons[*]')),
              entry ->> '$.reasons[*]', NULL) AS reasons,
           if(json_type(entry, '$.errors') = 'ARRAY', json_extract(entry, '$.errors[*]'), NULL) AS errors
    FROM (SELECT DISTINCT * FROM service_logs)
),
current_runs AS (
    SELECT run_id, revision, recorded_at, experiment, run_name, run_status, max_iter, c_value,
           if(class_weight IN ('none', 'None', ''), NULL, class_weight) AS class_weight, scores.*
    FROM tracked_runs
    QUALIFY row_number() OVER (PARTITION BY run_id ORDER BY revision DESC) = 1
)
