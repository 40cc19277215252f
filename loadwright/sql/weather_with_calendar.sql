SELECT f.id, f.city, f.date, f.temperature_2m_max, c.Year, c.atr_week, c.IsWeekend
FROM weather_fact f LEFT JOIN calendar_days c ON c.DateID = f.date
