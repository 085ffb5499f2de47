-- uses: checked
SELECT DISTINCT uid, sensor_id, event_ts, hertz FROM checked WHERE kind = 'speed' AND _is_valid
