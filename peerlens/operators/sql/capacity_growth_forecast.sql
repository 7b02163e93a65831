-- uses: stg_internet_exchanges
-- Live capacity per region and month, and twelve more months on the line through the last 36.
WITH p AS (
    SELECT x.clean_region AS region, CAST(date_trunc('month', c.created_at) AS DATE) AS month,
           CASE WHEN c.speed > 0 THEN c.speed ELSE 0 END AS speed
    FROM network_ixlan_connections c JOIN ix_lans l ON l.ixlan_id = c.ixlan_id JOIN stg_internet_exchanges x ON x.ix_id = l.ix_id
    WHERE c.operational
), months AS (
    SELECT CAST(unnest(generate_series((SELECT min(month) FROM p), (SELECT max(month) FROM p), INTERVAL 1 MONTH)) AS DATE) AS month
), actual AS (
    SELECT r.region, m.month, count(p.month) AS added_ports,
           CAST(sum(coalesce(sum(p.speed), 0)) OVER (PARTITION BY r.region ORDER BY m.month) AS DOUBLE) AS capacity_mbps,
           row_number() OVER (PARTITION BY r.region ORDER BY m.month) AS i,
           count(*) OVER (PARTITION BY r.region) AS n
    FROM (SELECT DISTINCT region FROM p) r CROSS JOIN months m LEFT JOIN p ON p.region = r.region AND p.month = m.month
    GROUP BY r.region, m.month
), line AS (
    SELECT region, max(month) AS last, coalesce(regr_slope(capacity_mbps, i - n), 0) AS slope, avg(capacity_mbps) AS level, avg(i - n) AS mid
    FROM actual WHERE i > n - 36 GROUP BY region
)
SELECT region, month, 'actual' AS kind, added_ports, capacity_mbps FROM actual
UNION ALL
SELECT region, CAST(last + to_months(CAST(s AS INTEGER)) AS DATE), 'forecast', NULL, level + slope * (s - mid)
FROM line CROSS JOIN generate_series(1, 12) g(s)
