-- uses: landed
SELECT uid, sensor_id, event_time, acceleration, velocity, peak_to_peak, _ingest_date, _source_file
FROM landed
WHERE feed = 'vibration_readings' AND _ingest_date = '20250409'
