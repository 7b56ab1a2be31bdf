WITH logs AS (FROM log_archive)
SELECT * EXCLUDE (receive_timestamp, day) FROM {{typed_inspections}}
