-- uses: hourly_weather
SELECT * EXCLUDE (file_name) FROM hourly_weather
