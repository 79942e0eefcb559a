-- uses: hourly_weather_join
SELECT * FROM hourly_weather_join
