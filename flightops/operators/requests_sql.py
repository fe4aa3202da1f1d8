"""DuckDB statements of the expected request reports."""

_CODED = r"""
WITH lookup AS (
  SELECT trim(regexp_replace(lower(split_part(request_text, ':', 1)), '\s+', ' ', 'g')) AS request, arg_min(ssr_code, source_line) AS ssr_code
  FROM ssr_codes GROUP BY 1),
coded AS (
  SELECT r.company_id, r.flight_number, r.record_locator, l.ssr_code
  FROM pnr_remarks r LEFT JOIN lookup l
    ON l.request = trim(regexp_replace(lower(split_part(r.special_service_request, ':', 1)), '\s+', ' ', 'g')))
"""

SSR_CODE_MIX_SQL = _CODED + """
, days AS (
  SELECT DISTINCT company_id, flight_number, scheduled_departure_date_local AS flight_day
  FROM pnr_bookings WHERE scheduled_departure_date_local IS NOT NULL)
SELECT d.company_id, d.flight_number, d.flight_day, c.ssr_code, count(*) AS requests
FROM coded c JOIN days d
  ON c.company_id IS NOT DISTINCT FROM d.company_id AND c.flight_number IS NOT DISTINCT FROM d.flight_number
GROUP BY ALL
"""

ASSISTANCE_MANIFEST_SQL = _CODED + """
, dated AS (
  SELECT company_id, flight_number, scheduled_departure_date_local AS flight_day, record_locator, count(*) AS passengers
  FROM pnr_bookings WHERE scheduled_departure_date_local IS NOT NULL GROUP BY ALL),
belongs AS (
  SELECT d.*, c.ssr_code FROM dated d JOIN coded c USING (flight_number, record_locator)
  UNION ALL
  SELECT c.company_id, c.flight_number, NULL, c.record_locator, 0, c.ssr_code
  FROM coded c ANTI JOIN dated d USING (flight_number, record_locator))
SELECT company_id, flight_number, flight_day, record_locator, passengers,
       coalesce(list_sort(list(DISTINCT ssr_code) FILTER (WHERE ssr_code IS NOT NULL)), []) AS codes,
       bool_or(ssr_code IS NULL) AS uncoded
FROM belongs GROUP BY company_id, flight_number, flight_day, record_locator, passengers
"""
