WITH logs AS (FROM log_archive)
SELECT * FROM {{assembled_turns}}
