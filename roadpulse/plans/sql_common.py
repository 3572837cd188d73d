"""Shared parts of the DuckDB statements that state what several jobs return.

Each job's statement lives beside the job as ``<JOB>_SQL``; it runs over the
landed tables registered as views under their table names.
"""

# Valid telemetry records, one per (topic_partition, msg_offset), with typed fields.
VALID_READINGS_CTE = r"""
rec AS (
  SELECT * FROM reading_messages
  QUALIFY row_number() OVER (PARTITION BY topic_partition, msg_offset ORDER BY broker_time) = 1
), j AS (
  SELECT *, CASE WHEN json_valid(msg_value) THEN json_type(msg_value) = 'OBJECT' ELSE false END AS complete
  FROM rec
), typed AS (
  SELECT *,
    CASE WHEN complete AND json_type(msg_value, '$.sensor_id') = 'VARCHAR'
         THEN json_extract_string(msg_value, '$.sensor_id') END AS sid,
    CASE WHEN NOT complete THEN NULL
         WHEN json_type(msg_value, '$.timestamp') = 'VARCHAR' THEN
           CASE WHEN regexp_full_match(json_extract_string(msg_value, '$.timestamp'),
                                       '[0-9]{2}/[0-9]{2}/[0-9]{4} [0-9]{2}:[0-9]{2}:[0-9]{2}')
                THEN try_strptime(json_extract_string(msg_value, '$.timestamp'), '%d/%m/%Y %H:%M:%S') END
         WHEN json_type(msg_value, '$.timestamp') IN ('UBIGINT', 'BIGINT', 'DOUBLE')
           THEN make_timestamp(CAST(round(CAST(json_extract_string(msg_value, '$.timestamp') AS DOUBLE) * 1000000) AS BIGINT))
    END AS rt
  FROM j
), valid AS (
  SELECT topic_partition, msg_offset, msg_key, broker_time, sid AS sensor_id, rt AS reading_time,
    TRY_CAST(json_extract_string(msg_value, '$.traffic_volume') AS INTEGER) AS traffic_volume,
    TRY_CAST(json_extract_string(msg_value, '$.avg_vehicle_speed') AS DOUBLE) AS avg_vehicle_speed,
    TRY_CAST(json_extract_string(msg_value, '$.vehicle_breakdown.cars') AS INTEGER) AS cars,
    TRY_CAST(json_extract_string(msg_value, '$.vehicle_breakdown.trucks') AS INTEGER) AS trucks,
    TRY_CAST(json_extract_string(msg_value, '$.vehicle_breakdown.bikes') AS INTEGER) AS bikes,
    json_extract_string(msg_value, '$.road_status.accident_reported') = 'true' AS accident_reported
  FROM typed WHERE complete AND sid IS NOT NULL AND sid <> '' AND rt IS NOT NULL
), win AS (
  SELECT *, time_bucket(INTERVAL 28 SECOND, reading_time, TIMESTAMP '1970-01-01') AS ws
  FROM valid
), counted AS (
  SELECT *, count(*) OVER (PARTITION BY sensor_id, ws) AS n_raw,
         row_number() OVER (PARTITION BY sensor_id, ws
                            ORDER BY reading_time DESC, topic_partition DESC, msg_offset DESC) AS rk
  FROM win
)
"""


WINDOW_END_TEXT = "CAST(epoch_ms(ws) + 28000 AS VARCHAR)"


# Landed prediction records that are complete JSON objects, one per (topic_partition, msg_offset).
PREDICTIONS_CTE = r"""
prec AS (
  SELECT * FROM prediction_messages
  QUALIFY row_number() OVER (PARTITION BY topic_partition, msg_offset ORDER BY broker_time) = 1
), pj AS (
  SELECT *, CASE WHEN json_valid(msg_value) THEN json_type(msg_value) = 'OBJECT' ELSE false END AS complete
  FROM prec
), pred AS (
  SELECT topic_partition, msg_offset, msg_key, broker_time,
    json_extract_string(msg_value, '$.sensor_id') AS sensor_id,
    json_extract_string(msg_value, '$.window_end') AS window_end,
    json_extract_string(msg_value, '$.prediction') AS prediction,
    CASE WHEN json_type(msg_value, '$.label') IN ('UBIGINT', 'BIGINT')
         THEN CAST(json_extract_string(msg_value, '$.label') AS INTEGER) END AS label
  FROM pj WHERE complete
)
"""


PREDICTION_WINDOWS_CTE = f"""
{PREDICTIONS_CTE}, pw AS (
  SELECT sensor_id, window_end, label, make_timestamp(CAST(window_end AS BIGINT) * 1000) AS wt FROM pred
  WHERE sensor_id <> '' AND window_end IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY sensor_id, window_end ORDER BY broker_time DESC, msg_offset DESC) = 1
), pwk AS (SELECT * FROM pw WHERE label IS NOT NULL AND regexp_full_match(window_end, '-?[0-9]+'))
"""


# Roads: features with a usable name merged by exact name, ids by first appearance.
ROADS_CTE = r"""
named AS (
  SELECT feature_no, properties.name AS name, properties.length AS length, geometry.type AS gtype,
         geometry.coordinates AS coords
  FROM road_features WHERE properties.name IS NOT NULL AND properties.name <> '' AND properties.name <> 'nan'
), roads AS (
  SELECT name, min(feature_no) AS first_feature,
         sum(CASE WHEN length IS NULL OR isnan(length) THEN 0 ELSE length END) AS total_length,
         count(*) AS n_features
  FROM named GROUP BY name
), ids AS (
  SELECT *, row_number() OVER (ORDER BY first_feature) - 1 AS ordinal FROM roads
)
"""


# Telemetry CSV lines: converted values and the first failing column.
LINES_CTE = r"""
conv AS (
  SELECT *,
    CASE WHEN regexp_full_match(timestamp, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4} [0-9]{1,2}:[0-9]{2}')
         THEN try_strptime(timestamp, '%d/%m/%Y %H:%M') END AS t,
    regexp_full_match(traffic_volume, '\s*[+-]?[0-9]+\s*') AS ok_volume,
    TRY_CAST(trim(avg_vehicle_speed) AS DOUBLE) IS NOT NULL AS ok_speed,
    regexp_full_match(vehicle_count_cars, '\s*[+-]?[0-9]+\s*') AS ok_cars,
    regexp_full_match(vehicle_count_trucks, '\s*[+-]?[0-9]+\s*') AS ok_trucks,
    regexp_full_match(vehicle_count_bikes, '\s*[+-]?[0-9]+\s*') AS ok_bikes,
    TRY_CAST(trim(temperature) AS DOUBLE) IS NOT NULL AS ok_temperature,
    TRY_CAST(trim(humidity) AS DOUBLE) IS NOT NULL AS ok_humidity,
    regexp_full_match(accident_reported, '\s*[+-]?[0-9]+\s*') AS ok_accident
  FROM reading_rows
), checked AS (
  SELECT *, CASE
    WHEN t IS NULL THEN 'timestamp'
    WHEN location_id IS NULL OR location_id = '' THEN 'location_id'
    WHEN NOT coalesce(ok_volume, false) THEN 'traffic_volume'
    WHEN NOT coalesce(ok_speed, false) THEN 'avg_vehicle_speed'
    WHEN NOT coalesce(ok_cars, false) THEN 'vehicle_count_cars'
    WHEN NOT coalesce(ok_trucks, false) THEN 'vehicle_count_trucks'
    WHEN NOT coalesce(ok_bikes, false) THEN 'vehicle_count_bikes'
    WHEN NOT coalesce(ok_temperature, false) THEN 'temperature'
    WHEN NOT coalesce(ok_humidity, false) THEN 'humidity'
    WHEN NOT coalesce(ok_accident, false) THEN 'accident_reported'
  END AS reason FROM conv
)
"""
