-- Months covered and missing per report folder.
WITH f AS (
  SELECT DISTINCT regexp_extract(source_file, '([^/]*)/[^/]*$', 1) AS folder,
    regexp_extract(regexp_extract(source_file, '([^/]*)$', 1), '-([A-Za-z]{3})[A-Za-z]*([0-9]{4})\.csv$', 1) AS mon,
    regexp_extract(regexp_extract(source_file, '([^/]*)$', 1), '-([A-Za-z]{3})[A-Za-z]*([0-9]{4})\.csv$', 2) AS yr
  FROM price_reports
),
m AS (
  SELECT folder, make_date(CAST(yr AS INTEGER),
    CAST((instr('JanFebMarAprMayJunJulAugSepOctNovDec', upper(substr(mon, 1, 1)) || lower(substr(mon, 2))) + 2) / 3 AS INTEGER), 1) AS month
  FROM f WHERE mon <> '' AND instr('JanFebMarAprMayJunJulAugSepOctNovDec', upper(substr(mon, 1, 1)) || lower(substr(mon, 2))) % 3 = 1
)
SELECT folder, min(month) AS first_month, max(month) AS last_month, count(DISTINCT month) AS n_months,
  CAST(date_diff('month', min(month), max(month)) + 1 - count(DISTINCT month) AS BIGINT) AS n_missing
FROM m GROUP BY folder
