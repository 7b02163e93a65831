-- uses: mart_ix_traffic_linked, asn_exchange_membership
-- Facilities hosting members of the ten busiest exchanges.
WITH top AS (SELECT ix_id FROM mart_ix_traffic_linked ORDER BY total_connections DESC, ix_id LIMIT 10)
SELECT m.ix_id, f.facility_id, count(DISTINCT m.network_id) AS shared_networks
FROM asn_exchange_membership m
JOIN top ON top.ix_id = m.ix_id
JOIN facility_network_map f ON f.network_id = m.network_id
JOIN asset_facilities a ON a.facility_id = f.facility_id
GROUP BY m.ix_id, f.facility_id
