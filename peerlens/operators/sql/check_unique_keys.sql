-- Non-NULL key values that occur more than once.
SELECT 'organizations' AS table_name, 'org_id' AS column_name, CAST(org_id AS BIGINT) AS value, count(*) AS occurrences FROM organizations WHERE org_id IS NOT NULL GROUP BY org_id HAVING count(*) > 1
UNION ALL
SELECT 'networks' AS table_name, 'network_id' AS column_name, CAST(network_id AS BIGINT) AS value, count(*) AS occurrences FROM networks WHERE network_id IS NOT NULL GROUP BY network_id HAVING count(*) > 1
UNION ALL
SELECT 'networks' AS table_name, 'asn' AS column_name, CAST(asn AS BIGINT) AS value, count(*) AS occurrences FROM networks WHERE asn IS NOT NULL GROUP BY asn HAVING count(*) > 1
UNION ALL
SELECT 'internet_exchanges' AS table_name, 'ix_id' AS column_name, CAST(ix_id AS BIGINT) AS value, count(*) AS occurrences FROM internet_exchanges WHERE ix_id IS NOT NULL GROUP BY ix_id HAVING count(*) > 1
UNION ALL
SELECT 'ix_lans' AS table_name, 'ixlan_id' AS column_name, CAST(ixlan_id AS BIGINT) AS value, count(*) AS occurrences FROM ix_lans WHERE ixlan_id IS NOT NULL GROUP BY ixlan_id HAVING count(*) > 1
UNION ALL
SELECT 'network_ixlan_connections' AS table_name, 'netixlan_id' AS column_name, CAST(netixlan_id AS BIGINT) AS value, count(*) AS occurrences FROM network_ixlan_connections WHERE netixlan_id IS NOT NULL GROUP BY netixlan_id HAVING count(*) > 1
UNION ALL
SELECT 'asset_facilities' AS table_name, 'facility_id' AS column_name, CAST(facility_id AS BIGINT) AS value, count(*) AS occurrences FROM asset_facilities WHERE facility_id IS NOT NULL GROUP BY facility_id HAVING count(*) > 1
UNION ALL
SELECT 'facility_network_map' AS table_name, 'id' AS column_name, CAST(id AS BIGINT) AS value, count(*) AS occurrences FROM facility_network_map WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1
