"""Shared SQL prelude for the oracle statements of the case queries.

The statements run on DuckDB over the raw tables registered under their own
names; they restate each query's rules independently of the DataFrame code.
"""

# Cases: one row per fir_id, district and unit of the unit's first report,
# the registration date (NULL when it does not exist) and clamped counts.
CASE_BASE_SQL = """
WITH first_unit AS (
  SELECT unit_id, trim(district_name) AS home_district, trim(unit_name) AS home_unit
  FROM (SELECT unit_id, district_name, unit_name,
               row_number() OVER (PARTITION BY unit_id ORDER BY fir_id) AS rn
        FROM fir_records)
  WHERE rn = 1),
raw_cases AS (
  SELECT * FROM fir_records QUALIFY row_number() OVER (PARTITION BY fir_id) = 1),
cases AS (
  SELECT r.fir_id, r.unit_id,
         u.home_district AS district_name, u.home_unit AS unit_name,
         trim(r.district_name) AS report_district,
         trim(r.crime_group_name) AS crime_group_name,
         trim(r.crime_head_name) AS crime_head_name,
         trim(r.fir_type) AS gravity, trim(r.fir_stage) AS case_status_name,
         r.fir_stage AS raw_stage, r.fir_year, r.fir_month, r.fir_day,
         CASE WHEN r.fir_year IS NULL OR r.fir_month IS NULL OR r.fir_day IS NULL THEN NULL
              ELSE try_strptime(printf('%04d-%02d-%02d', r.fir_year, r.fir_month, r.fir_day),
                                '%Y-%m-%d')::DATE END AS registered_date,
         r.latitude, r.longitude,
         greatest(coalesce(r.accused_count, 0), 0) AS accused,
         greatest(coalesce(r.male, 0), 0) + greatest(coalesce(r.female, 0), 0)
           + greatest(coalesce(r.boy, 0), 0) + greatest(coalesce(r.girl, 0), 0) AS victims,
         least(greatest(coalesce(r.arrested_count, 0), 0),
               greatest(coalesce(r.accused_count, 0), 0)) AS arrests,
         CASE WHEN r.chargesheeted_count > 0 THEN 1 ELSE 0 END AS chargesheeted,
         r.chargesheeted_count, r.arrested_count, r.accused_count,
         r.latitude IS NOT NULL AND r.longitude IS NOT NULL AS has_coords
  FROM raw_cases r LEFT JOIN first_unit u USING (unit_id)),
c AS (SELECT *, year(registered_date) AS crime_year FROM cases)
"""

# Geo groups of real-coordinate cases by the five dashboard keys.
GEO_GROUPS_SQL = CASE_BASE_SQL + """,
geo AS (
  SELECT district_name, unit_name, crime_group_name, crime_year, gravity,
         count(*) AS n, avg(latitude) AS lat, avg(longitude) AS lon
  FROM c WHERE has_coords
  GROUP BY ALL)
"""
