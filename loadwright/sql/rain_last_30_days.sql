WITH f AS (
  SELECT city, date, CASE WHEN NOT isnan(rain_sum) THEN rain_sum END AS rain FROM weather_fact
  QUALIFY row_number() OVER (PARTITION BY city, date ORDER BY load_dts DESC, id DESC) = 1
)
SELECT a.city, a.date, sum(b.rain) AS rain_30, count(b.rain) AS days
FROM f a JOIN f b ON a.city = b.city AND b.date BETWEEN a.date - 29 AND a.date
GROUP BY a.city, a.date
