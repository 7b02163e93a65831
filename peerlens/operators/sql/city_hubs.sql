-- Cities of exchanges and facilities: sites, networks at either, live bandwidth.
WITH ix AS (
  SELECT ix_id, CASE WHEN country IS NULL OR country = '' THEN 'Unknown' ELSE country END AS country,
         CASE WHEN city IS NULL OR city = '' THEN 'Unknown' ELSE city END AS city
  FROM internet_exchanges
), fac AS (
  SELECT facility_id, CASE WHEN country IS NULL OR country = '' THEN 'Unknown' ELSE country END AS country,
         CASE WHEN city IS NULL OR city = '' THEN 'Unknown' ELSE city END AS city
  FROM asset_facilities
), ports AS (
  SELECT ix.country, ix.city, c.net_id AS network_id, greatest(coalesce(c.speed, 0), 0) AS speed
  FROM network_ixlan_connections c JOIN ix_lans l USING (ixlan_id) JOIN ix USING (ix_id) JOIN networks n ON n.network_id = c.net_id
  WHERE c.operational
), tenants AS (
  SELECT fac.country, fac.city, m.network_id
  FROM facility_network_map m JOIN fac USING (facility_id) JOIN networks USING (network_id)
), cities AS (
  SELECT country, city, count(ix_id) AS exchanges, count(facility_id) AS facilities
  FROM (SELECT country, city, ix_id, NULL AS facility_id FROM ix UNION ALL SELECT country, city, NULL, facility_id FROM fac)
  GROUP BY ALL
), at_ix AS (SELECT country, city, count(DISTINCT network_id) AS n, sum(speed) AS bandwidth FROM ports GROUP BY ALL),
at_fac AS (SELECT country, city, count(DISTINCT network_id) AS n FROM tenants GROUP BY ALL),
at_any AS (
  SELECT country, city, count(DISTINCT network_id) AS n
  FROM (SELECT country, city, network_id FROM ports UNION ALL FROM tenants) GROUP BY ALL
)
SELECT country, city, exchanges, facilities, coalesce(at_ix.n, 0) AS exchange_networks, coalesce(at_fac.n, 0) AS facility_networks,
       coalesce(at_any.n, 0) AS networks, CAST(coalesce(at_ix.bandwidth, 0) AS BIGINT) AS total_bandwidth_mbps
FROM cities LEFT JOIN at_ix USING (country, city) LEFT JOIN at_fac USING (country, city) LEFT JOIN at_any USING (country, city)
