-- uses: stg_network_ixlan_connections
-- Exact rank-ceil(p n) median and 95th percentile of live port speeds per exchange.
WITH s AS (
    SELECT l.ix_id, c.clean_speed FROM stg_network_ixlan_connections c
    JOIN ix_lans l ON l.ixlan_id = c.ixlan_id JOIN internet_exchanges ix ON ix.ix_id = l.ix_id
    WHERE c.operational = true
), r AS (
    SELECT ix_id, clean_speed, row_number() OVER (PARTITION BY ix_id ORDER BY clean_speed) AS rk, count(*) OVER (PARTITION BY ix_id) AS n FROM s
)
SELECT ix_id, CAST(max(n) AS BIGINT) AS live_connections,
       CAST(max(CASE WHEN rk = (n + 1) // 2 THEN clean_speed END) AS INTEGER) AS p50_speed,
       CAST(max(CASE WHEN rk = (95 * n + 99) // 100 THEN clean_speed END) AS INTEGER) AS p95_speed
FROM r GROUP BY ix_id
