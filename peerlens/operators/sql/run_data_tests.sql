-- The eighteen column tests with their failure counts.
SELECT *, failures = 0 AS passed FROM (
SELECT 'organizations' AS table_name, 'org_id' AS column_name, 'not_null' AS test, (SELECT count(*) FROM organizations WHERE org_id IS NULL) AS failures
UNION ALL
SELECT 'networks' AS table_name, 'network_id' AS column_name, 'not_null' AS test, (SELECT count(*) FROM networks WHERE network_id IS NULL) AS failures
UNION ALL
SELECT 'networks' AS table_name, 'asn' AS column_name, 'not_null' AS test, (SELECT count(*) FROM networks WHERE asn IS NULL) AS failures
UNION ALL
SELECT 'internet_exchanges' AS table_name, 'ix_id' AS column_name, 'not_null' AS test, (SELECT count(*) FROM internet_exchanges WHERE ix_id IS NULL) AS failures
UNION ALL
SELECT 'ix_lans' AS table_name, 'ixlan_id' AS column_name, 'not_null' AS test, (SELECT count(*) FROM ix_lans WHERE ixlan_id IS NULL) AS failures
UNION ALL
SELECT 'network_ixlan_connections' AS table_name, 'netixlan_id' AS column_name, 'not_null' AS test, (SELECT count(*) FROM network_ixlan_connections WHERE netixlan_id IS NULL) AS failures
UNION ALL
SELECT 'asset_facilities' AS table_name, 'facility_id' AS column_name, 'not_null' AS test, (SELECT count(*) FROM asset_facilities WHERE facility_id IS NULL) AS failures
UNION ALL
SELECT 'facility_network_map' AS table_name, 'id' AS column_name, 'not_null' AS test, (SELECT count(*) FROM facility_network_map WHERE id IS NULL) AS failures
UNION ALL
SELECT 'facility_network_map' AS table_name, 'facility_id' AS column_name, 'not_null' AS test, (SELECT count(*) FROM facility_network_map WHERE facility_id IS NULL) AS failures
UNION ALL
SELECT 'facility_network_map' AS table_name, 'network_id' AS column_name, 'not_null' AS test, (SELECT count(*) FROM facility_network_map WHERE network_id IS NULL) AS failures
UNION ALL
SELECT 'organizations', 'org_id', 'unique', (SELECT count(*) FROM (SELECT org_id FROM organizations WHERE org_id IS NOT NULL GROUP BY org_id HAVING count(*) > 1))
UNION ALL
SELECT 'networks', 'network_id', 'unique', (SELECT count(*) FROM (SELECT network_id FROM networks WHERE network_id IS NOT NULL GROUP BY network_id HAVING count(*) > 1))
UNION ALL
SELECT 'networks', 'asn', 'unique', (SELECT count(*) FROM (SELECT asn FROM networks WHERE asn IS NOT NULL GROUP BY asn HAVING count(*) > 1))
UNION ALL
SELECT 'internet_exchanges', 'ix_id', 'unique', (SELECT count(*) FROM (SELECT ix_id FROM internet_exchanges WHERE ix_id IS NOT NULL GROUP BY ix_id HAVING count(*) > 1))
UNION ALL
SELECT 'ix_lans', 'ixlan_id', 'unique', (SELECT count(*) FROM (SELECT ixlan_id FROM ix_lans WHERE ixlan_id IS NOT NULL GROUP BY ixlan_id HAVING count(*) > 1))
UNION ALL
SELECT 'network_ixlan_connections', 'netixlan_id', 'unique', (SELECT count(*) FROM (SELECT netixlan_id FROM network_ixlan_connections WHERE netixlan_id IS NOT NULL GROUP BY netixlan_id HAVING count(*) > 1))
UNION ALL
SELECT 'asset_facilities', 'facility_id', 'unique', (SELECT count(*) FROM (SELECT facility_id FROM asset_facilities WHERE facility_id IS NOT NULL GROUP BY facility_id HAVING count(*) > 1))
UNION ALL
SELECT 'facility_network_map', 'id', 'unique', (SELECT count(*) FROM (SELECT id FROM facility_network_map WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1))
)
