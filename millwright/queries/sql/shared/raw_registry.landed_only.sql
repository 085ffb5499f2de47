-- uses: landed
SELECT * EXCLUDE (feed) FROM landed WHERE feed LIKE '%components'
