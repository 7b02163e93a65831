-- Rows with a NULL in a column that must be filled.
SELECT 'organizations' AS table_name, 'org_id' AS column_name, CAST(org_id AS BIGINT) AS row_id FROM organizations WHERE org_id IS NULL
UNION ALL
SELECT 'networks' AS table_name, 'network_id' AS column_name, CAST(network_id AS BIGINT) AS row_id FROM networks WHERE network_id IS NULL
UNION ALL
SELECT 'networks' AS table_name, 'asn' AS column_name, CAST(network_id AS BIGINT) AS row_id FROM networks WHERE asn IS NULL
UNION ALL
SELECT 'internet_exchanges' AS table_name, 'ix_id' AS column_name, CAST(ix_id AS BIGINT) AS row_id FROM internet_exchanges WHERE ix_id IS NULL
UNION ALL
SELECT 'ix_lans' AS table_name, 'ixlan_id' AS column_name, CAST(ixlan_id AS BIGINT) AS row_id FROM ix_lans WHERE ixlan_id IS NULL
UNION ALL
SELECT 'network_ixlan_connections' AS table_name, 'netixlan_id' AS column_name, CAST(netixlan_id AS BIGINT) AS row_id FROM network_ixlan_connections WHERE netixlan_id IS NULL
UNION ALL
SELECT 'asset_facilities' AS table_name, 'facility_id' AS column_name, CAST(facility_id AS BIGINT) AS row_id FROM asset_facilities WHERE facility_id IS NULL
UNION ALL
SELECT 'facility_network_map' AS table_name, 'id' AS column_name, CAST(id AS BIGINT) AS row_id FROM facility_network_map WHERE id IS NULL
UNION ALL
SELECT 'facility_network_map' AS table_name, 'facility_id' AS column_name, CAST(id AS BIGINT) AS row_id FROM facility_network_map WHERE facility_id IS NULL
UNION ALL
SELECT 'facility_network_map' AS table_name, 'network_id' AS column_name, CAST(id AS BIGINT) AS row_id FROM facility_network_map WHERE network_id IS NULL
