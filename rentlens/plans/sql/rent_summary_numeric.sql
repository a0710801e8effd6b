-- Summary cells as numbers; '**' and '++' are NULL.
SELECT release, line_no, zone,
  TRY_CAST(regexp_extract(release, 'oct-([0-9]{4})', 1) AS INTEGER) AS survey_year,
  CASE WHEN vacancy_rate IN ('**', '++') THEN NULL ELSE TRY_CAST(replace(vacancy_rate, ',', '') AS DOUBLE) END AS vacancy_rate,
  CASE WHEN availability_rate IN ('**', '++') THEN NULL ELSE TRY_CAST(replace(availability_rate, ',', '') AS DOUBLE) END AS availability_rate,
  CASE WHEN average_rent IN ('**', '++') THEN NULL ELSE TRY_CAST(replace(average_rent, ',', '') AS DOUBLE) END AS average_rent,
  CASE WHEN median_rent IN ('**', '++') THEN NULL ELSE TRY_CAST(replace(median_rent, ',', '') AS DOUBLE) END AS median_rent,
  CASE WHEN pct_change IN ('**', '++') THEN NULL ELSE TRY_CAST(replace(pct_change, ',', '') AS DOUBLE) END AS pct_change,
  CASE WHEN units IN ('**', '++') THEN NULL ELSE TRY_CAST(replace(units, ',', '') AS BIGINT) END AS units
FROM rent_summaries
