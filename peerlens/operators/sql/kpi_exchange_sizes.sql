-- uses: mart_ix_traffic_summary
-- Exchanges, connections and bandwidth per size tier.
SELECT ix_size_tier, count(*) AS ix_count, CAST(sum(total_connections) AS BIGINT) AS total_connections,
       CAST(sum(total_bandwidth_mbps) AS BIGINT) AS total_bandwidth
FROM mart_ix_traffic_summary GROUP BY ix_size_tier ORDER BY ix_count DESC, ix_size_tier
