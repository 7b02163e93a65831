-- uses: mart_network_peering_summary, mart_ix_traffic_summary, mart_geographic_analytics, mart_facility_analytics
-- Mart row counts as a smoke check.
SELECT 'Analytics Data Check' AS test_type,
       (SELECT count(*) FROM mart_network_peering_summary) AS network_summary_count,
       (SELECT count(*) FROM mart_ix_traffic_summary) AS ix_summary_count,
       (SELECT count(*) FROM mart_geographic_analytics) AS geo_analytics_count,
       (SELECT count(*) FROM mart_facility_analytics) AS facility_analytics_count
