-- uses: raw_readings, raw_registry
SELECT kind || '_readings' AS feed, * FROM raw_readings
UNION ALL BY NAME SELECT kind || '_components' AS feed, * FROM raw_registry
