-- uses: mart_network_peering_summary, mart_ix_traffic_summary, mart_facility_analytics
-- Idle share of networks, exchanges and facilities.
WITH u AS (
    SELECT 'networks' AS component, count(*) AS total, count(CASE WHEN total_peering_connections = 0 THEN 1 END) AS idle FROM mart_network_peering_summary
    UNION ALL
    SELECT 'exchanges', count(*), count(CASE WHEN total_connections = 0 THEN 1 END) FROM mart_ix_traffic_summary
    UNION ALL
    SELECT 'facilities', count(*), count(CASE WHEN networks_present = 0 THEN 1 END) FROM mart_facility_analytics
)
SELECT component, total, total - idle AS active, idle,
       CASE WHEN total = 0 THEN 0 ELSE idle::DOUBLE / total END AS idle_share
FROM u
