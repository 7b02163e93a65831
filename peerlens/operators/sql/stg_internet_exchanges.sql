-- Staging exchanges: raw row plus cleaned name, country and region.
SELECT *,
       coalesce(nullif(name, ''), 'Unknown IX') AS clean_name,
       coalesce(nullif(country, ''), 'Unknown') AS clean_country,
       coalesce(nullif(region_continent, ''), 'Unknown') AS clean_region
FROM internet_exchanges
