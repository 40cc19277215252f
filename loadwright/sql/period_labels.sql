WITH d AS (SELECT DISTINCT date AS DateID FROM weather_fact WHERE date IS NOT NULL)
SELECT DateID,
       strftime(DateID, '%Y-%m') AS atr_month,
       strftime(DateID, '%Y-%m') || '-W' ||
         lpad(CAST((dayofyear(DateID) + ((isodow(date_trunc('year', DateID)) - 7 + 7) % 7 + 1) - 2) // 7 + 1 AS VARCHAR), 2, '0') AS atr_week,
       CAST(isoyear(DateID) AS VARCHAR) || '-IW' || lpad(CAST(weekofyear(DateID) AS VARCHAR), 2, '0') AS atr_week_ISO
FROM d
