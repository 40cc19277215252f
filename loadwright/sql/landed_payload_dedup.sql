SELECT DISTINCT payload_id, site_id, requested_at, http_status, body FROM weather_payloads
