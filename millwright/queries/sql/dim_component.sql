-- uses: dimension
SELECT * FROM dimension
