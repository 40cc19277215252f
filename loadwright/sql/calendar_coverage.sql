WITH s AS (SELECT min(year(DateID)) AS lo, max(year(DateID)) AS hi, count(*) AS n FROM calendar_days)
SELECT CAST(lo AS INTEGER) AS min_year,
       CAST(hi AS INTEGER) AS max_year,
       CAST(n AS BIGINT) AS rows,
       CAST(make_date(hi + 1, 1, 1) - make_date(lo, 1, 1) AS BIGINT) AS expected_rows,
       CAST(2026 - 12 AS INTEGER) AS wanted_start,
       CAST(2026 + 2 AS INTEGER) AS wanted_end,
       coalesce(lo <= 2026 - 12 AND hi >= 2026 + 2 AND n = make_date(hi + 1, 1, 1) - make_date(lo, 1, 1), false) AS covered
FROM s
