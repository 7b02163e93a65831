-- uses: mart_geographic_analytics
-- Five-column market overview.
SELECT country, region, total_networks, total_organizations, market_size_tier
FROM mart_geographic_analytics ORDER BY total_networks DESC, country, region
