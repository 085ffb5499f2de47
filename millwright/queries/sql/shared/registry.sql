-- Every registry row with its parsed date and hierarchy levels.
-- uses: raw_registry
SELECT
    * REPLACE (
        CASE
            WHEN regexp_full_match(installation_date, '\d\d/\d\d/\d{4}')
                THEN try_strptime(installation_date, '%d/%m/%Y')::DATE
            WHEN regexp_full_match(installation_date, '(?s)\d{4}-\d\d-\d\d([ T].*)?')
                THEN try_cast(installation_date[1:10] AS DATE)
        END AS installation_date
    ),
    kind || '_components' AS feed,
    sha256(path) AS component_key,
    string_split(path, '/')[1] AS uns_enterprise,
    string_split(path, '/')[2] AS uns_site,
    string_split(path, '/')[3] AS uns_area,
    string_split(path, '/')[4] AS uns_machine,
    string_split(path, '/')[5] AS uns_component
FROM raw_registry
