SELECT * FROM weather_fact
QUALIFY row_number() OVER (PARTITION BY city, date ORDER BY load_dts DESC, id DESC) = 1
