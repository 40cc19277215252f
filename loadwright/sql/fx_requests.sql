SELECT DISTINCT 'D..EUR.SP00.A' AS series_key, start_period, end_period, 'jsondata' AS format
FROM fx_payloads
