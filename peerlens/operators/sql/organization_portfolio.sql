-- uses: stg_organizations
-- Networks, live connections, bandwidth and exchanges per organization.
SELECT o.org_id, o.clean_name AS org_name,
       (SELECT count(*) FROM networks n WHERE n.org_id = o.org_id) AS networks,
       (SELECT count(*) FROM network_ixlan_connections c JOIN networks n ON n.network_id = c.net_id
          WHERE n.org_id = o.org_id AND c.operational = true) AS live_connections,
       (SELECT CAST(coalesce(sum(CASE WHEN c.speed > 0 THEN c.speed ELSE 0 END), 0) AS BIGINT)
          FROM network_ixlan_connections c JOIN networks n ON n.network_id = c.net_id
          WHERE n.org_id = o.org_id AND c.operational = true) AS total_bandwidth_mbps,
       (SELECT count(DISTINCT ix.ix_id) FROM network_ixlan_connections c JOIN networks n ON n.network_id = c.net_id
          JOIN ix_lans l ON l.ixlan_id = c.ixlan_id JOIN internet_exchanges ix ON ix.ix_id = l.ix_id
          WHERE n.org_id = o.org_id AND c.operational = true) AS exchanges
FROM stg_organizations o
