-- Mean average rent per bedroom count, region and survey year.
WITH s AS (
  SELECT TRY_CAST(regexp_extract(release, 'oct-([0-9]{4})', 1) AS INTEGER) AS survey_year, area,
    CASE WHEN bachelor = '**' THEN NULL ELSE TRY_CAST(replace(bachelor, ',', '') AS DOUBLE) END AS bachelor,
    CASE WHEN one_bedroom = '**' THEN NULL ELSE TRY_CAST(replace(one_bedroom, ',', '') AS DOUBLE) END AS one_bedroom,
    CASE WHEN two_bedroom = '**' THEN NULL ELSE TRY_CAST(replace(two_bedroom, ',', '') AS DOUBLE) END AS two_bedroom,
    CASE WHEN three_bedroom_plus = '**' THEN NULL ELSE TRY_CAST(replace(three_bedroom_plus, ',', '') AS DOUBLE) END AS three_bedroom_plus,
    CASE WHEN total = '**' THEN NULL ELSE TRY_CAST(replace(total, ',', '') AS DOUBLE) END AS total
  FROM rent_surveys
  WHERE regexp_matches(regexp_extract(release, '([^/]*)$', 1), '^average_rent_oct-[0-9]{4}\.csv$')
),
bridge AS (
  SELECT DISTINCT region_name, unnest(string_split(aliases, ';')) AS alias
  FROM region_aliases WHERE source = 'survey'
)
SELECT b.region_name, s.survey_year, avg(s.bachelor) AS bachelor, avg(s.one_bedroom) AS one_bedroom,
  avg(s.two_bedroom) AS two_bedroom, avg(s.three_bedroom_plus) AS three_bedroom_plus, avg(s.total) AS total
FROM s JOIN bridge b ON s.area = b.alias
GROUP BY b.region_name, s.survey_year
