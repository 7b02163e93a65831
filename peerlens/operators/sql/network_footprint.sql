-- uses: asn_exchange_membership, stg_internet_exchanges
-- Exchanges, exchange countries and facilities per network.
SELECT n.network_id, n.asn,
       (SELECT count(DISTINCT m.ix_id) FROM asn_exchange_membership m WHERE m.network_id = n.network_id) AS exchanges,
       (SELECT count(DISTINCT x.clean_country) FROM asn_exchange_membership m
          JOIN stg_internet_exchanges x ON x.ix_id = m.ix_id WHERE m.network_id = n.network_id) AS exchange_countries,
       (SELECT count(DISTINCT f.facility_id) FROM facility_network_map f
          JOIN asset_facilities a ON a.facility_id = f.facility_id WHERE f.network_id = n.network_id) AS facilities
FROM networks n
