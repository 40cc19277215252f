WITH m AS (
  SELECT target_table, row_count,
         row_number() OVER (PARTITION BY target_table ORDER BY execution_date DESC, log_id DESC) AS rn
  FROM load_log WHERE target_table = 'FACT_WEATHER_DAILY' AND step = 'merge'
)
SELECT target_table, CAST(row_count AS INTEGER) AS logged,
       (SELECT count(*) FROM weather_fact) AS actual,
       row_count = (SELECT count(*) FROM weather_fact) AS matches
FROM m WHERE rn = 1
