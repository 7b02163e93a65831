-- uses: mart_network_peering_summary
-- Networks, connections and bandwidth per peering tier.
SELECT peering_tier, count(*) AS network_count, CAST(sum(total_peering_connections) AS BIGINT) AS total_connections,
       CAST(sum(total_bandwidth_mbps) AS BIGINT) AS total_bandwidth
FROM mart_network_peering_summary GROUP BY peering_tier ORDER BY network_count DESC, peering_tier
