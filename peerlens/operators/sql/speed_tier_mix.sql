-- uses: stg_networks, stg_network_ixlan_connections
-- Live ports and bandwidth per network country and speed tier.
SELECT n.clean_country AS country, c.speed_tier, count(*) AS connections, CAST(sum(c.clean_speed) AS BIGINT) AS total_bandwidth_mbps
FROM stg_network_ixlan_connections c JOIN stg_networks n ON n.network_id = c.net_id
WHERE c.operational = true
GROUP BY n.clean_country, c.speed_tier
