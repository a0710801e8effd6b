-- Cells per release, measure and reliability grade.
WITH cells AS (
  SELECT release, 'bachelor' AS measure, bachelor AS cell, bachelor_rel AS rel FROM rent_surveys
  UNION ALL SELECT release, 'one_bedroom', one_bedroom, one_bedroom_rel FROM rent_surveys
  UNION ALL SELECT release, 'two_bedroom', two_bedroom, two_bedroom_rel FROM rent_surveys
  UNION ALL SELECT release, 'three_bedroom_plus', three_bedroom_plus, three_bedroom_plus_rel FROM rent_surveys
  UNION ALL SELECT release, 'total', total, total_rel FROM rent_surveys
)
SELECT release, measure,
  CASE WHEN cell = '**' THEN '**' WHEN rel IS NULL OR trim(rel) = '' THEN 'none' ELSE trim(rel) END AS grade,
  count(*) AS n
FROM cells GROUP BY 1, 2, 3
