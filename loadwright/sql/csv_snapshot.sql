WITH obs AS (
  SELECT *, CASE WHEN json_valid(body) AND json_type(body) = 'OBJECT' AND json_type(body, '$.data.observations') = 'ARRAY'
                 THEN json_extract(body, '$.data.observations') END AS o
  FROM fx_payloads
),
fx AS (
  SELECT payload_id, requested_at, i AS obs_pos,
         CASE WHEN regexp_matches(json_extract_string(o, '$[' || i || '].obsDimension'), '^\s*[0-9]{4}-[0-9]{2}-[0-9]{2}([T ][0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]{1,9})?)?(Z|[+-][0-9]{2}:?[0-9]{2})?)?\s*$')
              THEN try_cast(substr(trim(json_extract_string(o, '$[' || i || '].obsDimension')), 1, 10) AS DATE) END AS date,
         json_extract_string(o, '$[' || i || '].seriesKey.CURRENCY') AS currency,
         'EUR' AS base_currency,
         CASE WHEN regexp_matches(json_extract_string(o, '$[' || i || '].obsValue'), '^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$')
              THEN try_cast(trim(json_extract_string(o, '$[' || i || '].obsValue')) AS DOUBLE) END AS exchange_rate,
         'ECB' AS source
  FROM (SELECT *, unnest(range(CAST(json_array_length(o) AS BIGINT))) AS i FROM obs WHERE http_status = 200 AND o IS NOT NULL)
)
SELECT date, currency, base_currency, exchange_rate, source, TIMESTAMP '2026-02-01 02:00:00' AS load_dts FROM fx
