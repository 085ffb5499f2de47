-- uses: checked
SELECT
    uid, sensor_id, event_ts, status, _q_uid_ok, _q_sid_ok, _q_ts_ok, _q_status_ok,
    _quarantine_reason, _is_valid, _ingest_date, _source_file
FROM checked
WHERE kind = 'power'
