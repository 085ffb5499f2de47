-- uses: checked
SELECT
    uid, sensor_id, event_ts, degrees, unit, degrees_c,
    _q_uid_ok, _q_sid_ok, _q_ts_ok, _q_deg_ok, _q_unit_ok, _q_deg_rng,
    _quarantine_reason, _is_valid, _ingest_date, _source_file
FROM checked
WHERE kind = 'temp'
