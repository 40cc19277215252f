SELECT city, date, weather_code, temperature_2m_max, temperature_2m_min, temperature_2m_mean,
       precipitation_sum, rain_sum, snowfall_sum, sunrise, sunset, daylight_duration,
       wind_speed_10m_max, wind_gusts_10m_max
FROM weather_staging
