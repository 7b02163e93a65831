-- Members, ports and bandwidth lost with each exchange, and networks that depend on it.
WITH m AS (
    SELECT n.network_id, l.ix_id, count(*) AS ports, sum(CASE WHEN c.speed > 0 THEN c.speed ELSE 0 END) AS bandwidth
    FROM network_ixlan_connections c
    JOIN networks n ON n.network_id = c.net_id
    JOIN ix_lans l ON l.ixlan_id = c.ixlan_id
    JOIN internet_exchanges x ON x.ix_id = l.ix_id
    WHERE c.operational
    GROUP BY n.network_id, l.ix_id
)
SELECT ix_id, count(*) AS members, CAST(sum(ports) AS BIGINT) AS lost_connections,
       CAST(sum(bandwidth) AS BIGINT) AS lost_bandwidth_mbps,
       count(*) FILTER (ix_id = (SELECT o.ix_id FROM m o WHERE o.network_id = m.network_id
                                 ORDER BY o.bandwidth DESC, o.ix_id LIMIT 1)) AS main_networks,
       count(*) FILTER (NOT EXISTS (SELECT 1 FROM m o WHERE o.network_id = m.network_id AND o.ix_id <> m.ix_id)) AS stranded_networks
FROM m GROUP BY ix_id
