-- uses: impact_yearly
SELECT * FROM impact_yearly
