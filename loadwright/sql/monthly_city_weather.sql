SELECT city, strftime(date, '%Y-%m') AS atr_month,
       avg(temperature_2m_mean) AS mean_temp,
       sum(precipitation_sum) AS precipitation,
       sum(snowfall_sum) AS snowfall,
       count(DISTINCT date) AS days
FROM weather_fact
WHERE city IS NOT NULL AND date IS NOT NULL
GROUP BY ALL
