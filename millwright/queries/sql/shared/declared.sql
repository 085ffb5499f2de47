-- One row per declared column of each contract.
SELECT
    feed,
    position,
    entry ->> 'name' AS column_name,
    entry ->> 'type' AS column_type,
    coalesce((entry ->> 'nullable') = 'false', false) AS required,
    entry -> 'tags' AS tags,
    entry -> '$.quality[*]' AS quality
FROM source_contracts, unnest(contract_json -> '$.columns[*]') WITH ORDINALITY AS t (entry, position)
