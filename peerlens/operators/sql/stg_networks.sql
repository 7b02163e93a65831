-- Staging networks: raw row plus display name, cleaned country and ASN class.
SELECT *,
       coalesce(nullif(name, ''), 'AS' || CAST(asn AS VARCHAR)) AS clean_name,
       coalesce(nullif(country, ''), 'Unknown') AS clean_country,
       CASE WHEN asn BETWEEN 1 AND 1023 THEN 'Reserved'
            WHEN asn BETWEEN 1024 AND 65535 THEN '16-bit'
            WHEN asn BETWEEN 65536 AND 4294967295 THEN '32-bit'
            ELSE 'Invalid' END AS asn_type
FROM networks
