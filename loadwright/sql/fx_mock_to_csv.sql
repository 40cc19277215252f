WITH s AS (SELECT min(start_period) AS lo, max(end_period) AS hi FROM fx_payloads),
days AS (SELECT CAST(g.d AS DATE) AS date, CAST(g.d AS DATE) - s.lo AS i
         FROM s, LATERAL generate_series(s.lo, s.hi, INTERVAL 1 DAY) AS g(d) WHERE s.lo IS NOT NULL)
SELECT date, c.currency, 'EUR' AS base_currency, round(0.8 + 0.001 * i, 4) AS exchange_rate, 'ECB' AS source, TIMESTAMP '2026-02-01 02:00:00' AS load_dts
FROM days, (VALUES ('USD'), ('GBP')) AS c(currency)
