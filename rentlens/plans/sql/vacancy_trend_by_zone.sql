-- Vacancy rate per folder, zone and year against the previous year.
WITH y AS (
  SELECT regexp_extract(release, '^(.*)/[^/]*$', 1) AS folder, zone,
    TRY_CAST(regexp_extract(release, 'oct-([0-9]{4})', 1) AS INTEGER) AS survey_year,
    avg(CASE WHEN vacancy_rate = '**' THEN NULL ELSE TRY_CAST(vacancy_rate AS DOUBLE) END) AS vacancy_rate
  FROM rent_summaries GROUP BY 1, 2, 3
)
SELECT c.folder, c.zone, c.survey_year, c.vacancy_rate, p.vacancy_rate AS prev_vacancy_rate,
  c.vacancy_rate - p.vacancy_rate AS change_points
FROM y c LEFT JOIN y p ON c.folder = p.folder AND c.zone = p.zone AND p.survey_year = c.survey_year - 1
