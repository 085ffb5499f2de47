WITH tables AS (
    SELECT 'raw' AS layer, feed || '_raw' AS table_name, contract_json FROM source_contracts
    UNION ALL SELECT 'bronze', feed, contract_json FROM source_contracts
),
layers AS (SELECT unnest(['raw', 'bronze', 'silver', 'gold', 'audit']) AS layer),
entries AS (
    SELECT layer, table_name, unnest(contract_json -> '$.columns[*]') AS entry FROM tables
    UNION ALL
    SELECT
        layer, table_name,
        unnest((contract_json -> '$.derived_columns[*]') || (contract_json -> '$.standardization[*]'))
    FROM tables
    WHERE layer = 'bronze'
)
SELECT
    'schema' AS level, layer, NULL::VARCHAR AS table_name, NULL::VARCHAR AS column_name,
    'layer' AS tag_key, layer AS tag_value
FROM layers
UNION ALL SELECT 'schema', layer, NULL, NULL, 'domain', 'iot' FROM layers
UNION ALL SELECT 'table', layer, table_name, NULL, 'layer', layer FROM tables
UNION ALL
SELECT 'table', layer, table_name, NULL, tag.key, tag.value ->> '$'
FROM tables, json_each(contract_json -> '$.governance.table_tags') AS tag
WHERE tag.key != 'layer'
UNION ALL
SELECT 'column', layer, table_name, entry ->> 'name', tag.key, tag.value ->> '$'
FROM entries, json_each(entry -> 'tags') AS tag
