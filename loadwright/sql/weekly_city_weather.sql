SELECT city,
       strftime(date, '%Y-%m') || '-W' ||
         lpad(CAST((dayofyear(date) + ((isodow(date_trunc('year', date)) - 7 + 7) % 7 + 1) - 2) // 7 + 1 AS VARCHAR), 2, '0') AS atr_week,
       max(temperature_2m_max) AS high,
       min(temperature_2m_min) AS low,
       sum(rain_sum) AS rain,
       count(*) AS days
FROM weather_fact
WHERE city IS NOT NULL
GROUP BY ALL
