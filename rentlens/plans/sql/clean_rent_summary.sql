-- Summary rows: availability and letters dropped, '**' as '-1'.
SELECT release, line_no, zone,
  CASE WHEN vacancy_rate = '**' THEN '-1' ELSE vacancy_rate END AS vacancy_rate,
  CASE WHEN average_rent = '**' THEN '-1' ELSE average_rent END AS average_rent,
  CASE WHEN median_rent = '**' THEN '-1' ELSE median_rent END AS median_rent,
  CASE WHEN pct_change = '**' THEN '-1' ELSE pct_change END AS pct_change,
  CASE WHEN units = '**' THEN '-1' ELSE units END AS units
FROM rent_summaries
