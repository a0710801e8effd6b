-- Survey rows with letters and the empty last column dropped, '**' as '-1'.
SELECT release, line_no, area,
  CASE WHEN bachelor = '**' THEN '-1' ELSE bachelor END AS bachelor,
  CASE WHEN one_bedroom = '**' THEN '-1' ELSE one_bedroom END AS one_bedroom,
  CASE WHEN two_bedroom = '**' THEN '-1' ELSE two_bedroom END AS two_bedroom,
  CASE WHEN three_bedroom_plus = '**' THEN '-1' ELSE three_bedroom_plus END AS three_bedroom_plus,
  CASE WHEN total = '**' THEN '-1' ELSE total END AS total
FROM rent_surveys
