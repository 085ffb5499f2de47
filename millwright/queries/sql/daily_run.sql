-- uses: raw_readings.with_landed, raw_registry.with_landed, recommendations
SELECT * FROM recommendations
