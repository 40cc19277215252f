WITH d AS (SELECT DISTINCT date AS DateID, make_date(year(date), 12, 31) AS dec31
           FROM weather_fact WHERE date IS NOT NULL)
SELECT DateID,
       dayofyear(dec31) = 366 AS IsLeapYear,
       (dayofyear(dec31) + ((isodow(date_trunc('year', dec31)) - 7 + 7) % 7 + 1) - 2) // 7 + 1 = 53 AS Has53Weeks,
       weekofyear(dec31) = 53 AS Has53ISOWeeks
FROM d
