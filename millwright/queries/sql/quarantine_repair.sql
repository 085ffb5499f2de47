-- uses: checked
WITH numbers AS (
    SELECT *, list_transform(
        ['hertz', 'degrees', 'acceleration', 'velocity', 'peak_to_peak'],
        lambda name: try_cast(replace(
            regexp_extract(try_cast(_rescued_data AS JSON) ->> name, '^-?\d+,\d+$'), ',', '.'
        ) AS DOUBLE)
    ) AS recovered
    FROM checked
    WHERE NOT _is_valid AND _q_uid_ok AND _q_sid_ok AND _q_ts_ok
),
repaired AS (
    SELECT
        feed, uid, sensor_id, event_ts,
        upper(trim(status, ' ')) AS status,
        if(kind = 'speed', coalesce(hertz, recovered[1]), NULL) AS hertz,
        if(kind = 'temp', coalesce(degrees, recovered[2]), NULL) AS degrees,
        upper(trim(unit, ' ')) AS unit,
        if(kind = 'vibration', coalesce(acceleration, recovered[3]), NULL) AS acceleration,
        if(kind = 'vibration', coalesce(velocity, recovered[4]), NULL) AS velocity,
        if(kind = 'vibration', coalesce(peak_to_peak, recovered[5]), NULL) AS peak_to_peak,
        _source_file
    FROM numbers
)
SELECT * FROM repaired
WHERE status IN ('ON', 'OFF')
    OR hertz BETWEEN 0 AND 500
    OR (degrees BETWEEN -50 AND 300 AND unit IN ('C', 'F'))
    OR (acceleration BETWEEN 0 AND 100 AND velocity BETWEEN 0 AND 100
        AND peak_to_peak BETWEEN 0 AND 1000)
