-- uses: checked, registry
WITH outcomes AS (
    SELECT feed, expectation, passed
    FROM checked UNPIVOT (passed FOR expectation IN (
        _q_uid_ok AS 'uid_not_null', _q_sid_ok AS 'sensor_id_not_null',
        _q_ts_ok AS 'timestamp_parsed', _q_status_ok AS 'status_is_on_off',
        _q_hz_ok AS 'hertz_numeric', _q_hz_rng AS 'hertz_range',
        _q_deg_ok AS 'degrees_numeric', _q_unit_ok AS 'unit_is_c_or_f',
        _q_acc_ok AS 'acc_numeric', _q_vel_ok AS 'vel_numeric', _q_p2p_ok AS 'p2p_numeric'
    ))
    UNION ALL SELECT feed, 'uid_not_null', uid IS NOT NULL FROM registry
    UNION ALL SELECT feed, 'sensor_id_not_null', sensor_id IS NOT NULL FROM registry
    UNION ALL SELECT feed, 'path_not_null', path IS NOT NULL FROM registry
    UNION ALL SELECT feed, 'name_not_null', name IS NOT NULL FROM registry
    UNION ALL SELECT feed, 'installation_date_parsed', installation_date IS NOT NULL FROM registry
),
feeds (feed, own) AS (
    VALUES
        ('power_readings', ['timestamp_parsed', 'status_is_on_off']),
        ('speed_readings', ['timestamp_parsed', 'hertz_numeric', 'hertz_range']),
        ('temp_readings', ['timestamp_parsed', 'degrees_numeric', 'unit_is_c_or_f']),
        ('vibration_readings', ['timestamp_parsed', 'acc_numeric', 'vel_numeric', 'p2p_numeric'])
    UNION ALL
    SELECT
        unnest(['power', 'speed', 'temp', 'vibration']) || '_components',
        ['path_not_null', 'name_not_null', 'installation_date_parsed']
),
counts AS (
    SELECT
        feed, listed.expectation,
        count(*) FILTER (outcomes.expectation = 'uid_not_null') AS rows_checked,
        count(*) FILTER (outcomes.expectation = listed.expectation AND outcomes.passed) AS passed
    FROM (
        SELECT feed, unnest(['uid_not_null', 'sensor_id_not_null'] || own) AS expectation FROM feeds
    ) AS listed
    LEFT JOIN outcomes USING (feed)
    GROUP BY feed, listed.expectation
)
SELECT *, rows_checked - passed AS failed, passed / nullif(rows_checked, 0) AS pass_rate FROM counts
