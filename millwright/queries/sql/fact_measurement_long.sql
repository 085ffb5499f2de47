-- uses: facts
SELECT * EXCLUDE (feed, installation_date) FROM facts
