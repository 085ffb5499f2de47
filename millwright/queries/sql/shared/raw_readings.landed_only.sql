-- uses: landed
SELECT * EXCLUDE (feed, path, installation_date, name) FROM landed WHERE feed LIKE '%readings'
