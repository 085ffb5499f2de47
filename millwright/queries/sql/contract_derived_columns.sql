-- The expressions of the standard contracts, spelled out.
-- uses: checked, registry
SELECT feed, uid, sensor_id, _source_file, column_name, value_string, NULL::DOUBLE AS value_double
FROM registry UNPIVOT INCLUDE NULLS (
    value_string FOR column_name IN (uns_enterprise, uns_site, uns_area, uns_machine, uns_component)
)
WHERE kind = 'power' OR (kind = 'speed' AND column_name IN ('uns_machine', 'uns_component'))
UNION ALL
SELECT feed, uid, sensor_id, _source_file, 'degrees_c', NULL, degrees_c FROM checked WHERE kind = 'temp'
