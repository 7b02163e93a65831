-- Staging facilities: raw row plus cleaned name and country.
SELECT *,
       coalesce(nullif(name, ''), 'Unknown Facility') AS clean_name,
       coalesce(nullif(country, ''), 'Unknown') AS clean_country
FROM asset_facilities
