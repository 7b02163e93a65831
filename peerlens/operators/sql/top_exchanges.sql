-- uses: mart_ix_traffic_summary
-- Ten exchanges with the most connections.
SELECT ix_name, ix_country, ix_region, connected_networks, total_connections, total_bandwidth_mbps,
       ix_size_tier, bandwidth_tier
FROM mart_ix_traffic_summary ORDER BY total_connections DESC, ix_id LIMIT 10
