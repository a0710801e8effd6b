-- Average total rent per folder, area and year against the previous year.
WITH y AS (
  SELECT regexp_extract(release, '^(.*)/[^/]*$', 1) AS folder, area,
    TRY_CAST(regexp_extract(release, 'oct-([0-9]{4})', 1) AS INTEGER) AS survey_year,
    avg(CASE WHEN total = '**' THEN NULL ELSE TRY_CAST(replace(total, ',', '') AS DOUBLE) END) AS average_total
  FROM rent_surveys
  WHERE regexp_matches(regexp_extract(release, '([^/]*)$', 1), '^average_rent_oct-[0-9]{4}\.csv$')
  GROUP BY 1, 2, 3
)
SELECT c.folder, c.area, c.survey_year, c.average_total, p.average_total AS prev_average_total,
  CASE WHEN p.average_total <> 0 THEN c.average_total / p.average_total - 1 END AS growth
FROM y c LEFT JOIN y p ON c.folder = p.folder AND c.area = p.area AND p.survey_year = c.survey_year - 1
