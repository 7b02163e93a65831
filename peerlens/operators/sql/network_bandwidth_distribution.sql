-- uses: mart_network_peering_summary
-- Networks and bandwidth per network bandwidth tier.
SELECT bandwidth_tier, count(*) AS network_count, CAST(sum(total_bandwidth_mbps) AS BIGINT) AS total_bandwidth_mbps,
       count(*)::DOUBLE / (SELECT count(*) FROM mart_network_peering_summary) AS share_of_networks
FROM mart_network_peering_summary GROUP BY bandwidth_tier
