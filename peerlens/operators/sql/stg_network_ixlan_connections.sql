-- Staging connections: raw row plus clean speed, operational flag, IP class and speed tier.
SELECT *,
       CAST(CASE WHEN speed > 0 THEN speed ELSE 0 END AS INTEGER) AS clean_speed,
       coalesce(operational, false) AS is_operational,
       CASE WHEN ipaddr4 IS NOT NULL AND ipaddr6 IS NOT NULL THEN 'Dual Stack'
            WHEN ipaddr4 IS NOT NULL THEN 'IPv4 Only'
            WHEN ipaddr6 IS NOT NULL THEN 'IPv6 Only'
            ELSE 'No IP' END AS ip_version_type,
       CASE WHEN speed >= 100000 THEN '100G+'
            WHEN speed >= 10000 THEN '10G+'
            WHEN speed >= 1000 THEN '1G+'
            WHEN speed >= 100 THEN '100M+'
            WHEN speed > 0 THEN 'Sub-100M'
            ELSE 'Unknown' END AS speed_tier
FROM network_ixlan_connections
