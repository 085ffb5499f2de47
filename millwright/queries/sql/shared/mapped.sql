-- uses: checked, sensors
SELECT * FROM checked JOIN sensors USING (kind, sensor_id) WHERE _is_valid
