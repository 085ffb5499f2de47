-- uses: anomalies
SELECT * FROM anomalies
