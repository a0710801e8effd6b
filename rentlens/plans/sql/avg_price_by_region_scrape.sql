-- Mean cleaned price of distinct listing rows inside each region, per scrape run.
WITH d AS (SELECT DISTINCT id, scrape_id, latitude, longitude, TRY_CAST(trunc(TRY_CAST(regexp_replace(price, '[$,\s]', '', 'g') AS DECIMAL(38, 10))) AS INTEGER) AS price FROM listing_snapshots WHERE longitude IS NOT NULL AND latitude IS NOT NULL),
pts AS (SELECT row_number() OVER () AS pkey, id, scrape_id, latitude, longitude, price, longitude AS x, latitude AS y FROM d),
cur AS (
  SELECT collection, name, feature_pos, geometry_type, geometry FROM (
    SELECT *, row_number() OVER (PARTITION BY collection, name ORDER BY feature_pos DESC) AS rn FROM region_shapes
  ) WHERE rn = 1
),
polys AS (
  SELECT region, row_number() OVER () AS pid, p AS rings FROM (
    SELECT name AS region,
      CASE WHEN json_extract_string(geometry, '$.type') = 'Polygon'
           THEN [CAST(json_extract(geometry, '$.coordinates') AS DOUBLE[][][])]
           ELSE CAST(json_extract(geometry, '$.coordinates') AS DOUBLE[][][][]) END AS ps
    FROM cur
  ), unnest(ps) AS t(p)
),
bbox AS (
  SELECT pid, region, list_min([v[1] FOR v IN rings[1]]) AS x0, list_max([v[1] FOR v IN rings[1]]) AS x1,
    list_min([v[2] FOR v IN rings[1]]) AS y0, list_max([v[2] FOR v IN rings[1]]) AS y1
  FROM polys
),
ring_rows AS (SELECT pid, unnest(rings) AS ring FROM polys),
edges AS (
  SELECT pid, ring[i][1] AS ex1, ring[i][2] AS ey1, ring[(i % len(ring)) + 1][1] AS ex2, ring[(i % len(ring)) + 1][2] AS ey2
  FROM ring_rows, generate_series(1, len(ring)) AS g(i)
),
regions AS (SELECT DISTINCT name AS region FROM cur),
contains AS (
  -- (point key, region) for every polygon that strictly contains the point
  SELECT DISTINCT pt.pkey, b.region
  FROM pts pt JOIN bbox b ON pt.x > b.x0 AND pt.x < b.x1 AND pt.y > b.y0 AND pt.y < b.y1
  JOIN edges e ON e.pid = b.pid
  GROUP BY pt.pkey, b.region, b.pid
  HAVING sum(CASE WHEN (e.ey1 > pt.y) <> (e.ey2 > pt.y)
                   AND (((e.ex2 - e.ex1) * (pt.y - e.ey1) - (e.ey2 - e.ey1) * (pt.x - e.ex1)) > 0) = (e.ey2 > e.ey1)
                  THEN 1 ELSE 0 END) % 2 = 1
     AND NOT bool_or(((e.ex2 - e.ex1) * (pt.y - e.ey1) - (e.ey2 - e.ey1) * (pt.x - e.ex1)) = 0
                     AND pt.x BETWEEN least(e.ex1, e.ex2) AND greatest(e.ex1, e.ex2)
                     AND pt.y BETWEEN least(e.ey1, e.ey2) AND greatest(e.ey1, e.ey2))
)
SELECT c.region, p.scrape_id, count(*) AS n_rows, avg(p.price) AS avg_price FROM contains c JOIN pts p ON p.pkey = c.pkey GROUP BY 1, 2
