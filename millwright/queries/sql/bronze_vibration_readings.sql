-- uses: checked
SELECT
    uid, sensor_id, event_ts, acceleration, velocity, peak_to_peak, _q_uid_ok, _q_sid_ok, _q_ts_ok,
    _q_acc_ok, _q_vel_ok, _q_p2p_ok, _q_acc_rng, _q_vel_rng, _q_p2p_rng,
    _quarantine_reason, _is_valid, _ingest_date, _source_file
FROM checked
WHERE kind = 'vibration'
