-- Metro total rows (last line of each file) paired per folder and year.
WITH s AS (
  SELECT release, line_no, area, total,
    regexp_extract(release, '^(.*)/[^/]*$', 1) AS folder,
    TRY_CAST(regexp_extract(release, 'oct-([0-9]{4})', 1) AS INTEGER) AS survey_year,
    regexp_extract(regexp_extract(release, '([^/]*)$', 1), '^(average|median)_rent_oct-[0-9]{4}\.csv$', 1) AS stat
  FROM rent_surveys
),
last AS (
  SELECT folder, survey_year, stat, arg_max(area, line_no) AS area, arg_max(total, line_no) AS total
  FROM s WHERE stat <> '' GROUP BY release, folder, survey_year, stat
),
a AS (SELECT * FROM last WHERE stat = 'average'),
m AS (SELECT * FROM last WHERE stat = 'median')
SELECT coalesce(a.folder, m.folder) AS folder, coalesce(a.survey_year, m.survey_year) AS survey_year,
  coalesce(a.area, m.area) AS metro_area,
  CASE WHEN a.total = '**' THEN NULL ELSE TRY_CAST(replace(a.total, ',', '') AS DOUBLE) END AS average_total,
  CASE WHEN m.total = '**' THEN NULL ELSE TRY_CAST(replace(m.total, ',', '') AS DOUBLE) END AS median_total
FROM a FULL OUTER JOIN m ON a.folder = m.folder AND a.survey_year = m.survey_year
