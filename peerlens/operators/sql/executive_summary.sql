-- uses: mart_network_peering_summary
-- Headline counts and total live bandwidth.
SELECT (SELECT count(*) FROM organizations) AS organizations,
       (SELECT count(*) FROM networks) AS networks,
       (SELECT count(*) FROM internet_exchanges) AS exchanges,
       (SELECT count(*) FROM asset_facilities) AS facilities,
       (SELECT CAST(sum(total_bandwidth_mbps) AS BIGINT) FROM mart_network_peering_summary) AS total_bandwidth_mbps
