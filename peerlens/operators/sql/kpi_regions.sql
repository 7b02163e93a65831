-- uses: mart_geographic_analytics
-- Countries and summed counts per owner region.
SELECT region, count(*) AS country_count, CAST(sum(total_networks) AS BIGINT) AS total_networks,
       CAST(sum(total_organizations) AS BIGINT) AS total_organizations, CAST(sum(total_ixs) AS BIGINT) AS total_ixs
FROM mart_geographic_analytics GROUP BY region ORDER BY total_networks DESC, region
