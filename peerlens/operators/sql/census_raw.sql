-- Raw-table row counts as a smoke check.
SELECT 'Raw Data Check' AS test_type,
       (SELECT count(*) FROM organizations) AS organizations_count,
       (SELECT count(*) FROM networks) AS networks_count,
       (SELECT count(*) FROM internet_exchanges) AS ix_count
