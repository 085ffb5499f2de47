-- Every raw reading with its parsed time, flags and reasons.
-- uses: raw_readings
SELECT
    *,
    kind || '_readings' AS feed,
    CASE
        WHEN regexp_matches(event_time, '[ T]24:') THEN NULL
        WHEN regexp_full_match(event_time, '\d\d/\d\d/\d{4} \d\d:\d\d')
            THEN try_strptime(event_time, '%d/%m/%Y %H:%M')
        WHEN regexp_full_match(event_time, '\d{4}-\d\d-\d\d([ T]\d\d:\d\d(:\d\d(\.\d{1,6})?)?)?')
            THEN try_cast(event_time AS TIMESTAMP)
        WHEN regexp_full_match(
            event_time, '\d{4}-\d\d-\d\d[ T]\d\d:\d\d:\d\d(\.\d{1,6})?(Z|[+-]\d\d:\d\d)'
        ) THEN make_timestamp(epoch_us(try_cast(event_time AS TIMESTAMPTZ)))
    END AS event_ts,
    CASE unit WHEN 'C' THEN degrees WHEN 'F' THEN (degrees - 32) * 5 / 9 END AS degrees_c,
    uid IS NOT NULL AS _q_uid_ok,
    sensor_id IS NOT NULL AS _q_sid_ok,
    event_ts IS NOT NULL AS _q_ts_ok,
    if(kind = 'power', coalesce(status IN ('ON', 'OFF'), false), NULL) AS _q_status_ok,
    if(kind = 'speed', hertz IS NOT NULL, NULL) AS _q_hz_ok,
    hertz BETWEEN 0 AND 500 AS _q_hz_rng,
    if(kind = 'temp', degrees IS NOT NULL, NULL) AS _q_deg_ok,
    if(kind = 'temp', coalesce(unit IN ('C', 'F'), false), NULL) AS _q_unit_ok,
    degrees BETWEEN -50 AND 300 AS _q_deg_rng,
    if(kind = 'vibration', acceleration IS NOT NULL, NULL) AS _q_acc_ok,
    if(kind = 'vibration', velocity IS NOT NULL, NULL) AS _q_vel_ok,
    if(kind = 'vibration', peak_to_peak IS NOT NULL, NULL) AS _q_p2p_ok,
    acceleration BETWEEN 0 AND 100 AS _q_acc_rng,
    velocity BETWEEN 0 AND 100 AS _q_vel_rng,
    peak_to_peak BETWEEN 0 AND 1000 AS _q_p2p_rng,
    list_filter([
        if(NOT _q_uid_ok, 'UID is null', NULL),
        if(NOT _q_sid_ok, 'sensor_id is null', NULL),
        if(NOT _q_ts_ok, 'timestamp parse failed', NULL),
        if(NOT _q_status_ok, 'status not in ON/OFF', NULL),
        if(NOT _q_hz_ok, 'hertz not numeric', NULL),
        if(NOT _q_hz_rng, 'hertz out of range (0-500)', NULL),
        if(NOT _q_deg_ok, 'degrees not numeric', NULL),
        if(NOT _q_unit_ok, 'unit not in C/F', NULL),
        if(NOT _q_deg_rng, 'degrees out of range (-50..300)', NULL),
        if(NOT _q_acc_ok, 'acceleration not numeric', NULL),
        if(NOT _q_vel_ok, 'velocity not numeric', NULL),
        if(NOT _q_p2p_ok, 'peak_to_peak not numeric', NULL),
        if(NOT _q_acc_rng, 'acceleration out of range (0-100)', NULL),
        if(NOT _q_vel_rng, 'velocity out of range (0-100)', NULL),
        if(NOT _q_p2p_rng, 'peak_to_peak out of range (0-1000)', NULL)
    ], lambda reason: reason IS NOT NULL) AS _quarantine_reason,
    len(_quarantine_reason) = 0 AS _is_valid
FROM raw_readings
