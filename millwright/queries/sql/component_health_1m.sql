-- uses: health
SELECT * FROM health
