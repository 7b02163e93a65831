-- Rows whose foreign key names a missing parent.
SELECT 'networks' AS child_table, 'org_id' AS child_column, CAST(x.network_id AS BIGINT) AS child_key, CAST(x.org_id AS BIGINT) AS missing_id FROM networks x WHERE x.org_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM organizations y WHERE y.org_id = x.org_id)
UNION ALL
SELECT 'ix_lans' AS child_table, 'ix_id' AS child_column, CAST(x.ixlan_id AS BIGINT) AS child_key, CAST(x.ix_id AS BIGINT) AS missing_id FROM ix_lans x WHERE x.ix_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM internet_exchanges y WHERE y.ix_id = x.ix_id)
UNION ALL
SELECT 'network_ixlan_connections' AS child_table, 'net_id' AS child_column, CAST(x.netixlan_id AS BIGINT) AS child_key, CAST(x.net_id AS BIGINT) AS missing_id FROM network_ixlan_connections x WHERE x.net_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM networks y WHERE y.network_id = x.net_id)
UNION ALL
SELECT 'network_ixlan_connections' AS child_table, 'ixlan_id' AS child_column, CAST(x.netixlan_id AS BIGINT) AS child_key, CAST(x.ixlan_id AS BIGINT) AS missing_id FROM network_ixlan_connections x WHERE x.ixlan_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM ix_lans y WHERE y.ixlan_id = x.ixlan_id)
UNION ALL
SELECT 'facility_network_map' AS child_table, 'facility_id' AS child_column, CAST(x.id AS BIGINT) AS child_key, CAST(x.facility_id AS BIGINT) AS missing_id FROM facility_network_map x WHERE x.facility_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM asset_facilities y WHERE y.facility_id = x.facility_id)
UNION ALL
SELECT 'facility_network_map' AS child_table, 'network_id' AS child_column, CAST(x.id AS BIGINT) AS child_key, CAST(x.network_id AS BIGINT) AS missing_id FROM facility_network_map x WHERE x.network_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM networks y WHERE y.network_id = x.network_id)
