-- uses: mart_network_peering_summary
-- Each network country's share of networks and of live bandwidth.
WITH c AS (
    SELECT network_country, count(*) AS network_count,
           CAST(coalesce(sum(total_bandwidth_mbps), 0) AS BIGINT) AS total_bandwidth_mbps
    FROM mart_network_peering_summary GROUP BY network_country
), t AS (SELECT sum(network_count) AS n, sum(total_bandwidth_mbps) AS b FROM c)
SELECT network_country, network_count, total_bandwidth_mbps,
       network_count::DOUBLE / t.n AS network_share,
       CASE WHEN coalesce(t.b, 0) = 0 THEN 0 ELSE total_bandwidth_mbps::DOUBLE / t.b END AS bandwidth_share
FROM c, t
