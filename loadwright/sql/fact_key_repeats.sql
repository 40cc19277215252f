SELECT city, date, count(*) AS rows, list_sort(list(id)) AS ids
FROM weather_fact
WHERE city IS NOT NULL AND date IS NOT NULL
GROUP BY city, date
HAVING count(*) > 1
