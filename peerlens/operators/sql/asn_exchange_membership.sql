-- Networks with a live connection at an exchange, and how many.
SELECT n.network_id, n.asn, ix.ix_id, count(*) AS live_connections
FROM network_ixlan_connections c
JOIN networks n ON n.network_id = c.net_id
JOIN ix_lans l ON l.ixlan_id = c.ixlan_id
JOIN internet_exchanges ix ON ix.ix_id = l.ix_id
WHERE c.operational = true
GROUP BY n.network_id, n.asn, ix.ix_id
