-- uses: mart_ix_traffic_summary
-- Six-column exchange overview.
SELECT ix_name, ix_country, connected_networks, total_connections, ix_size_tier, total_bandwidth_mbps
FROM mart_ix_traffic_summary ORDER BY total_connections DESC, ix_id
