-- uses: checked
SELECT
    uid, sensor_id, event_ts, acceleration, velocity, peak_to_peak,
    make_timestamp(epoch_us(checked._ingest_ts)) AS _ingest_ts,
    make_timestamp(epoch_us(min(checked._ingest_ts) OVER (PARTITION BY uid))) AS first_ingest_ts,
    count(*) OVER (PARTITION BY uid) AS deliveries
FROM checked
WHERE kind = 'vibration' AND _is_valid
QUALIFY row_number() OVER (
    PARTITION BY uid
    ORDER BY (checked._ingest_ts, event_ts, sensor_id, acceleration, velocity, peak_to_peak) DESC
) = 1
