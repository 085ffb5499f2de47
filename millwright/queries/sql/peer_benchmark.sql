-- uses: series, dimension
WITH means AS (
    SELECT
        component_key, signal_name,
        array_to_string(string_split(path, '/')[1:4], '/') AS machine_path,
        avg(minute_value) AS own_mean
    FROM series
    JOIN dimension USING (component_key)
    WHERE uns_machine IS NOT NULL
    GROUP BY ALL
)
SELECT *, if(abs(own_mean - peer_mean) <= 1e-9, 0, own_mean - peer_mean) AS difference
FROM (
    SELECT own.*, count(peer.own_mean) AS peers, avg(peer.own_mean) AS peer_mean
    FROM means AS own
    LEFT JOIN means AS peer
        ON peer.machine_path = own.machine_path AND peer.signal_name = own.signal_name
        AND peer.component_key != own.component_key
    GROUP BY ALL
)
