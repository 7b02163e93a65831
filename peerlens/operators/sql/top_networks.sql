-- uses: mart_network_peering_summary
-- Ten networks with the most live connections.
SELECT network_name, org_name, network_country, total_ixs_connected, total_peering_connections,
       total_bandwidth_mbps, peering_tier, bandwidth_tier
FROM mart_network_peering_summary ORDER BY total_peering_connections DESC, network_id LIMIT 10
