-- uses: checked, registry, declared
WITH texts AS (
    SELECT feed, _source_file, column_name, text
    FROM (
        SELECT
            feed, _source_file, uid, sensor_id, event_ts::VARCHAR AS event_time, status, unit,
            COLUMNS('^(hertz|degrees|acceleration|velocity|peak_to_peak)$')::VARCHAR
        FROM checked
        UNION ALL BY NAME
        SELECT feed, _source_file, uid, sensor_id, path, name, COLUMNS('installation_date')::VARCHAR
        FROM registry
    ) UNPIVOT INCLUDE NULLS (text FOR column_name IN (* EXCLUDE (feed, _source_file)))
),
rules AS (
    SELECT feed, column_name, 'not_null' AS rule, ['null'::JSON] AS arguments
    FROM declared
    WHERE required
    UNION ALL
    SELECT feed, column_name, entry ->> 'rule', list(entry -> 'expr')
    FROM declared, unnest(quality) AS t (entry)
    GROUP BY ALL
),
assessed AS (
    SELECT *, list_bool_or(list_transform(arguments, lambda argument: CASE rule
        WHEN 'not_null' THEN text IS NULL
        WHEN 'between' THEN try_cast(text AS DOUBLE)
            NOT BETWEEN (argument ->> 'min')::DOUBLE AND (argument ->> 'max')::DOUBLE
        WHEN 'in' THEN NOT list_contains(argument ->> '$[*]', text)
        WHEN 'regex' THEN NOT regexp_full_match(text, argument ->> '$')
        WHEN 'contains' THEN NOT contains(text, argument ->> '$')
    END)) AS fails
    FROM rules
    LEFT JOIN texts USING (feed, column_name)
    WHERE regexp_matches(feed, '^(power|speed|temp|vibration)_')
)
SELECT
    feed, column_name, rule,
    if(rule IN ('regex', 'contains'), 'warn', 'error') AS severity,
    count(_source_file) AS rows_checked,
    count(_source_file) FILTER (fails) AS failed,
    count(DISTINCT _source_file) FILTER (fails) AS files_affected
FROM assessed
GROUP BY ALL
