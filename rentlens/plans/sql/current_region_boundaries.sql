-- The feature with the highest position per collection and name.
SELECT collection, name, feature_pos, geometry_type, geometry FROM (
  SELECT *, row_number() OVER (PARTITION BY collection, name ORDER BY feature_pos DESC) AS rn FROM region_shapes
) WHERE rn = 1
