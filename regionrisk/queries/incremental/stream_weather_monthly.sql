-- uses: weather_monthly
SELECT * FROM weather_monthly
