SELECT 'power' AS kind, * FROM power_readings
UNION ALL BY NAME SELECT 'speed' AS kind, * FROM speed_readings
UNION ALL BY NAME SELECT 'temp' AS kind, * FROM temp_readings
UNION ALL BY NAME SELECT 'vibration' AS kind, * FROM vibration_readings
