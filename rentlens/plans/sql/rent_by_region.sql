-- Mean of paired average and median total rents per region and survey year.
WITH s AS (
  SELECT regexp_extract(release, '^(.*)/[^/]*$', 1) AS folder,
         TRY_CAST(regexp_extract(release, 'oct-([0-9]{4})', 1) AS INTEGER) AS survey_year,
         regexp_extract(regexp_extract(release, '([^/]*)$', 1), '^(average|median)_rent_oct-[0-9]{4}\.csv$', 1) AS stat,
         area,
         CASE WHEN total = '**' THEN NULL ELSE TRY_CAST(replace(total, ',', '') AS DOUBLE) END AS v
  FROM rent_surveys
),
pairs AS (
  SELECT a.folder, a.survey_year, a.area, a.v AS average_total, m.v AS median_total
  FROM s a JOIN s m ON a.folder = m.folder AND a.survey_year = m.survey_year AND a.area = m.area
  WHERE a.stat = 'average' AND m.stat = 'median'
),
bridge AS (
  SELECT DISTINCT region_name, unnest(string_split(aliases, ';')) AS alias
  FROM region_aliases WHERE source = 'survey'
)
SELECT b.region_name, p.survey_year, avg(p.median_total) AS median_rent, avg(p.average_total) AS average_rent
FROM pairs p JOIN bridge b ON p.area = b.alias
GROUP BY b.region_name, p.survey_year
