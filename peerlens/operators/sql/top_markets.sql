-- uses: mart_geographic_analytics
-- Fifteen markets with the most networks.
SELECT country, region, total_networks, total_organizations, total_ixs, total_facilities, market_size_tier, bandwidth_tier
FROM mart_geographic_analytics ORDER BY total_networks DESC, country, region LIMIT 15
