-- Regions with no surveyed area per survey year, and why.
WITH years AS (
  SELECT DISTINCT TRY_CAST(regexp_extract(release, 'oct-([0-9]{4})', 1) AS INTEGER) AS survey_year
  FROM rent_surveys
),
regions AS (SELECT DISTINCT region_name FROM region_aliases),
lists AS (
  SELECT region_name, max(coalesce(length(aliases), 0)) AS len
  FROM region_aliases WHERE source = 'survey' GROUP BY region_name
),
bridge AS (
  SELECT DISTINCT region_name, unnest(string_split(aliases, ';')) AS alias
  FROM region_aliases WHERE source = 'survey'
),
matched AS (
  SELECT DISTINCT b.region_name, TRY_CAST(regexp_extract(s.release, 'oct-([0-9]{4})', 1) AS INTEGER) AS survey_year
  FROM rent_surveys s JOIN bridge b ON s.area = b.alias
)
SELECT r.region_name, y.survey_year,
  CASE WHEN coalesce(l.len, 0) = 0 THEN 'no_list' ELSE 'no_match' END AS reason
FROM regions r CROSS JOIN years y
LEFT JOIN lists l ON l.region_name = r.region_name
WHERE y.survey_year IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM matched m WHERE m.region_name = r.region_name AND m.survey_year = y.survey_year)
