SELECT 'power' AS kind, * FROM power_components
UNION ALL BY NAME SELECT 'speed' AS kind, * FROM speed_components
UNION ALL BY NAME SELECT 'temp' AS kind, * FROM temp_components
UNION ALL BY NAME SELECT 'vibration' AS kind, * FROM vibration_components
