WITH runs AS (
  SELECT scrape_id, lag(scrape_id) OVER (ORDER BY scrape_id) AS earlier_id
  FROM (SELECT DISTINCT scrape_id FROM listing_snapshots)
),
priced AS (
  SELECT DISTINCT id, scrape_id,
    TRY_CAST(trunc(TRY_CAST(regexp_replace(price, '[$,\s]', '', 'g') AS DECIMAL(38, 10))) AS INTEGER) AS price
  FROM listing_snapshots
),
changes AS (
  SELECT r.scrape_id, count(*) AS n_matched, avg(ln(p.price / e.price)) AS log_ratio
  FROM runs r
  JOIN priced p ON p.scrape_id = r.scrape_id AND p.price > 0
  JOIN priced e ON e.scrape_id = r.earlier_id AND e.id = p.id AND e.price > 0
  GROUP BY r.scrape_id
)
SELECT scrape_id, coalesce(n_matched, 0) AS n_matched, exp(log_ratio) AS price_ratio,
  100 * exp(sum(coalesce(log_ratio, 0)) OVER (ORDER BY scrape_id)) AS price_index
FROM runs LEFT JOIN changes USING (scrape_id)
