-- uses: mart_ix_traffic_linked
-- Exchanges, connections and bandwidth per exchange region (LAN-based mart).
SELECT ix_region, count(*) AS ix_count, CAST(sum(total_connections) AS BIGINT) AS total_connections,
       CAST(sum(total_bandwidth_mbps) AS BIGINT) AS total_bandwidth_mbps,
       CAST(sum(connected_networks) AS BIGINT) AS connected_networks
FROM mart_ix_traffic_linked GROUP BY ix_region
