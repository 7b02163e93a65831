-- NULL, empty, whitespace-only and padded counts per text column.
SELECT 'organizations' AS table_name, 'name' AS column_name, count(*) AS row_count, count(*) - count(name) AS null_count, count(CASE WHEN name = '' THEN 1 END) AS empty_count, count(CASE WHEN name <> '' AND regexp_full_match(name, '[ \t\r\n]+') THEN 1 END) AS whitespace_only_count, count(CASE WHEN name <> '' AND NOT regexp_full_match(name, '[ \t\r\n]+') AND regexp_matches(name, '(^[ \t\r\n])|([ \t\r\n]$)') THEN 1 END) AS padded_count FROM organizations
UNION ALL
SELECT 'organizations' AS table_name, 'website' AS column_name, count(*) AS row_count, count(*) - count(website) AS null_count, count(CASE WHEN website = '' THEN 1 END) AS empty_count, count(CASE WHEN website <> '' AND regexp_full_match(website, '[ \t\r\n]+') THEN 1 END) AS whitespace_only_count, count(CASE WHEN website <> '' AND NOT regexp_full_match(website, '[ \t\r\n]+') AND regexp_matches(website, '(^[ \t\r\n])|([ \t\r\n]$)') THEN 1 END) AS padded_count FROM organizations
UNION ALL
SELECT 'organizations' AS table_name, 'city' AS column_name, count(*) AS row_count, count(*) - count(city) AS null_count, count(CASE WHEN city = '' THEN 1 END) AS empty_count, count(CASE WHEN city <> '' AND regexp_full_match(city, '[ \t\r\n]+') THEN 1 END) AS whitespace_only_count, count(CASE WHEN city <> '' AND NOT regexp_full_match(city, '[ \t\r\n]+') AND regexp_matches(city, '(^[ \t\r\n])|([ \t\r\n]$)') THEN 1 END) AS padded_count FROM organizations
UNION ALL
SELECT 'organizations' AS table_name, 'country' AS column_name, count(*) AS row_count, count(*) - count(country) AS null_count, count(CASE WHEN country = '' THEN 1 END) AS empty_count, count(CASE WHEN country <> '' AND regexp_full_match(country, '[ \t\r\n]+') THEN 1 END) AS whitespace_only_count, count(CASE WHEN country <> '' AND NOT regexp_full_match(country, '[ \t\r\n]+') AND regexp_matches(country, '(^[ \t\r\n])|([ \t\r\n]$)') THEN 1 END) AS padded_count FROM organizations
UNION ALL
SELECT 'organizations' AS table_name, 'region_continent' AS column_name, count(*) AS row_count, count(*) - count(region_continent) AS null_count, count(CASE WHEN region_continent = '' THEN 1 END) AS empty_count, count(CASE WHEN region_continent <> '' AND regexp_full_match(region_continent, '[ \t\r\n]+') THEN 1 END) AS whitespace_only_count, count(CASE WHEN region_continent <> '' AND NOT regexp_full_match(region_continent, '[ \t\r\n]+') AND regexp_matches(region_continent, '(^[ \t\r\n])|([ \t\r\n]$)') THEN 1 END) AS padded_count FROM organizations
UNION ALL
SELECT 'organizations' AS table_name, 'address1' AS column_name, count(*) AS row_count, count(*) - count(address1) AS null_count, count(CASE WHEN address1 = '' THEN 1 END) AS empty_count, count(CASE WHEN address1 <> '' AND regexp_full_match(address1, '[ \t\r\n]+') THEN 1 END) AS whitespace_only_count, count(CASE WHEN address1 <> '' AND NOT regexp_full_match(address1, '[ \t\r\n]+') AND regexp_matches(address1, '(^[ \t\r\n])|([ \t\r\n]$)') THEN 1 END) AS padded_count FROM organizations
UNION ALL
SELECT 'organizations' AS table_name, 'address2' AS column_name, count(*) AS row_count, count(*) - count(address2) AS null_count, count(CASE WHEN address2 = '' THEN 1 END) AS empty_count, count(CASE WHEN address2 <> '' AND regexp_full_match(address2, '[ \t\r\n]+') THEN 1 END) AS whitespace_only_count, count(CASE WHEN address2 <> '' AND NOT regexp_full_match(address2, '[ \t\r\n]+') AND regexp_matches(address2, '(^[ \t\r\n])|([ \t\r\n]$)') THEN 1 END) AS padded_count FROM organizations
UNION ALL
SELECT 'organizations' AS table_name, 'zipcode' AS column_name, count(*) AS row_count, count(*) - count(zipcode) AS null_count, count(CASE WHEN zipcode = '' THEN 1 END) AS empty_count, count(CASE WHEN zipcode <> '' AND regexp_full_match(zipcode, '[ \t\r\n]+') THEN 1 END) AS whitespace_only_count, count(CASE WHEN zipcode <> '' AND NOT regexp_full_match(zipcode, '[ \t\r\n]+') AND regexp_matches(zipcode, '(^[ \t\r\n])|([ \t\r\n]$)') THEN 1 END) AS padded_count FROM organizations
UNION ALL
SELECT 'organizations' AS table_name, 'state' AS column_name, count(*) AS row_count, count(*) - count(state) AS null_count, count(CASE WHEN state = '' THEN 1 END) AS empty_count, count(CASE WHEN state <> '' AND regexp_full_match(state, '[ \t\r\n]+') THEN 1 END) AS whitespace_only_count, count(CASE WHEN state <> '' AND NOT regexp_full_match(state, '[ \t\r\n]+') AND regexp_matches(state, '(^[ \t\r\n])|([ \t\r\n]$)') THEN 1 END) AS padded_count FROM organizations
UNION ALL
SELECT 'organizations' AS table_name, 'phone' AS column_name, count(*) AS row_count, count(*) - count(phone) AS null_count, count(CASE WHEN phone = '' THEN 1 END) AS empty_count, count(CASE WHEN phone <> '' AND regexp_full_match(phone, '[ \t\r\n]+') THEN 1 END) AS whitespace_only_count, count(CASE WHEN phone <> '' AND NOT regexp_full_match(phone, '[ \t\r\n]+') AND regexp_matches(phone, '(^[ \t\r\n])|([ \t\r\n]$)') THEN 1 END) AS padded_count FROM organizations
UNION ALL
SELECT 'organizations' AS table_name, 'email' AS column_name, count(*) AS row_count, count(*) - count(email) AS null_count, count(CASE WHEN email = '' THEN 1 END) AS empty_count, count(CASE WHEN email <> '' AND regexp_full_match(email, '[ \t\r\n]+') THEN 1 END) AS whitespace_only_count, count(CASE WHEN email <> '' AND NOT regexp_full_match(email, '[ \t\r\n]+') AND regexp_matches(email, '(^[ \t\r\n])|([ \t\r\n]$)') THEN 1 END) AS padded_count FROM organizations
UNION ALL
SELECT 'networks' AS table_name, 'name' AS column_name, count(*) AS row_count, count(*) - count(name) AS null_count, count(CASE WHEN name = '' THEN 1 END) AS empty_count, count(CASE WHEN name <> '' AND regexp_full_match(name, '[ \t\r\n]+') THEN 1 END) AS whitespace_only_count, count(CASE WHEN name <> '' AND NOT regexp_full_match(name, '[ \t\r\n]+') AND regexp_matches(name, '(^[ \t\r\n])|([ \t\r\n]$)') THEN 1 END) AS padded_count FROM networks
UNION ALL
SELECT 'networks' AS table_name, 'country' AS column_name, count(*) AS row_count, count(*) - count(country) AS null_count, count(CASE WHEN country = '' THEN 1 END) AS empty_count, count(CASE WHEN country <> '' AND regexp_full_match(country, '[ \t\r\n]+') THEN 1 END) AS whitespace_only_count, count(CASE WHEN country <> '' AND NOT regexp_full_match(country, '[ \t\r\n]+') AND regexp_matches(country, '(^[ \t\r\n])|([ \t\r\n]$)') THEN 1 END) AS padded_count FROM networks
UNION ALL
SELECT 'networks' AS table_name, 'website' AS column_name, count(*) AS row_count, count(*) - count(website) AS null_count, count(CASE WHEN website = '' THEN 1 END) AS empty_count, count(CASE WHEN website <> '' AND regexp_full_match(website, '[ \t\r\n]+') THEN 1 END) AS whitespace_only_count, count(CASE WHEN website <> '' AND NOT regexp_full_match(website, '[ \t\r\n]+') AND regexp_matches(website, '(^[ \t\r\n])|([ \t\r\n]$)') THEN 1 END) AS padded_count FROM networks
UNION ALL
SELECT 'internet_exchanges' AS table_name, 'name' AS column_name, count(*) AS row_count, count(*) - count(name) AS null_count, count(CASE WHEN name = '' THEN 1 END) AS empty_count, count(CASE WHEN name <> '' AND regexp_full_match(name, '[ \t\r\n]+') THEN 1 END) AS whitespace_only_count, count(CASE WHEN name <> '' AND NOT regexp_full_match(name, '[ \t\r\n]+') AND regexp_matches(name, '(^[ \t\r\n])|([ \t\r\n]$)') THEN 1 END) AS padded_count FROM internet_exchanges
UNION ALL
SELECT 'internet_exchanges' AS table_name, 'city' AS column_name, count(*) AS row_count, count(*) - count(city) AS null_count, count(CASE WHEN city = '' THEN 1 END) AS empty_count, count(CASE WHEN city <> '' AND regexp_full_match(city, '[ \t\r\n]+') THEN 1 END) AS whitespace_only_count, count(CASE WHEN city <> '' AND NOT regexp_full_match(city, '[ \t\r\n]+') AND regexp_matches(city, '(^[ \t\r\n])|([ \t\r\n]$)') THEN 1 END) AS padded_count FROM internet_exchanges
UNION ALL
SELECT 'internet_exchanges' AS table_name, 'country' AS column_name, count(*) AS row_count, count(*) - count(country) AS null_count, count(CASE WHEN country = '' THEN 1 END) AS empty_count, count(CASE WHEN country <> '' AND regexp_full_match(country, '[ \t\r\n]+') THEN 1 END) AS whitespace_only_count, count(CASE WHEN country <> '' AND NOT regexp_full_match(country, '[ \t\r\n]+') AND regexp_matches(country, '(^[ \t\r\n])|([ \t\r\n]$)') THEN 1 END) AS padded_count FROM internet_exchanges
UNION ALL
SELECT 'internet_exchanges' AS table_name, 'region_continent' AS column_name, count(*) AS row_count, count(*) - count(region_continent) AS null_count, count(CASE WHEN region_continent = '' THEN 1 END) AS empty_count, count(CASE WHEN region_continent <> '' AND regexp_full_match(region_continent, '[ \t\r\n]+') THEN 1 END) AS whitespace_only_count, count(CASE WHEN region_continent <> '' AND NOT regexp_full_match(region_continent, '[ \t\r\n]+') AND regexp_matches(region_continent, '(^[ \t\r\n])|([ \t\r\n]$)') THEN 1 END) AS padded_count FROM internet_exchanges
UNION ALL
SELECT 'internet_exchanges' AS table_name, 'website' AS column_name, count(*) AS row_count, count(*) - count(website) AS null_count, count(CASE WHEN website = '' THEN 1 END) AS empty_count, count(CASE WHEN website <> '' AND regexp_full_match(website, '[ \t\r\n]+') THEN 1 END) AS whitespace_only_count, count(CASE WHEN website <> '' AND NOT regexp_full_match(website, '[ \t\r\n]+') AND regexp_matches(website, '(^[ \t\r\n])|([ \t\r\n]$)') THEN 1 END) AS padded_count FROM internet_exchanges
UNION ALL
SELECT 'internet_exchanges' AS table_name, 'tech_email' AS column_name, count(*) AS row_count, count(*) - count(tech_email) AS null_count, count(CASE WHEN tech_email = '' THEN 1 END) AS empty_count, count(CASE WHEN tech_email <> '' AND regexp_full_match(tech_email, '[ \t\r\n]+') THEN 1 END) AS whitespace_only_count, count(CASE WHEN tech_email <> '' AND NOT regexp_full_match(tech_email, '[ \t\r\n]+') AND regexp_matches(tech_email, '(^[ \t\r\n])|([ \t\r\n]$)') THEN 1 END) AS padded_count FROM internet_exchanges
UNION ALL
SELECT 'internet_exchanges' AS table_name, 'policy_email' AS column_name, count(*) AS row_count, count(*) - count(policy_email) AS null_count, count(CASE WHEN policy_email = '' THEN 1 END) AS empty_count, count(CASE WHEN policy_email <> '' AND regexp_full_match(policy_email, '[ \t\r\n]+') THEN 1 END) AS whitespace_only_count, count(CASE WHEN policy_email <> '' AND NOT regexp_full_match(policy_email, '[ \t\r\n]+') AND regexp_matches(policy_email, '(^[ \t\r\n])|([ \t\r\n]$)') THEN 1 END) AS padded_count FROM internet_exchanges
UNION ALL
SELECT 'ix_lans' AS table_name, 'name' AS column_name, count(*) AS row_count, count(*) - count(name) AS null_count, count(CASE WHEN name = '' THEN 1 END) AS empty_count, count(CASE WHEN name <> '' AND regexp_full_match(name, '[ \t\r\n]+') THEN 1 END) AS whitespace_only_count, count(CASE WHEN name <> '' AND NOT regexp_full_match(name, '[ \t\r\n]+') AND regexp_matches(name, '(^[ \t\r\n])|([ \t\r\n]$)') THEN 1 END) AS padded_count FROM ix_lans
UNION ALL
SELECT 'ix_lans' AS table_name, 'descr' AS column_name, count(*) AS row_count, count(*) - count(descr) AS null_count, count(CASE WHEN descr = '' THEN 1 END) AS empty_count, count(CASE WHEN descr <> '' AND regexp_full_match(descr, '[ \t\r\n]+') THEN 1 END) AS whitespace_only_count, count(CASE WHEN descr <> '' AND NOT regexp_full_match(descr, '[ \t\r\n]+') AND regexp_matches(descr, '(^[ \t\r\n])|([ \t\r\n]$)') THEN 1 END) AS padded_count FROM ix_lans
UNION ALL
SELECT 'asset_facilities' AS table_name, 'name' AS column_name, count(*) AS row_count, count(*) - count(name) AS null_count, count(CASE WHEN name = '' THEN 1 END) AS empty_count, count(CASE WHEN name <> '' AND regexp_full_match(name, '[ \t\r\n]+') THEN 1 END) AS whitespace_only_count, count(CASE WHEN name <> '' AND NOT regexp_full_match(name, '[ \t\r\n]+') AND regexp_matches(name, '(^[ \t\r\n])|([ \t\r\n]$)') THEN 1 END) AS padded_count FROM asset_facilities
UNION ALL
SELECT 'asset_facilities' AS table_name, 'city' AS column_name, count(*) AS row_count, count(*) - count(city) AS null_count, count(CASE WHEN city = '' THEN 1 END) AS empty_count, count(CASE WHEN city <> '' AND regexp_full_match(city, '[ \t\r\n]+') THEN 1 END) AS whitespace_only_count, count(CASE WHEN city <> '' AND NOT regexp_full_match(city, '[ \t\r\n]+') AND regexp_matches(city, '(^[ \t\r\n])|([ \t\r\n]$)') THEN 1 END) AS padded_count FROM asset_facilities
UNION ALL
SELECT 'asset_facilities' AS table_name, 'country' AS column_name, count(*) AS row_count, count(*) - count(country) AS null_count, count(CASE WHEN country = '' THEN 1 END) AS empty_count, count(CASE WHEN country <> '' AND regexp_full_match(country, '[ \t\r\n]+') THEN 1 END) AS whitespace_only_count, count(CASE WHEN country <> '' AND NOT regexp_full_match(country, '[ \t\r\n]+') AND regexp_matches(country, '(^[ \t\r\n])|([ \t\r\n]$)') THEN 1 END) AS padded_count FROM asset_facilities
UNION ALL
SELECT 'asset_facilities' AS table_name, 'website' AS column_name, count(*) AS row_count, count(*) - count(website) AS null_count, count(CASE WHEN website = '' THEN 1 END) AS empty_count, count(CASE WHEN website <> '' AND regexp_full_match(website, '[ \t\r\n]+') THEN 1 END) AS whitespace_only_count, count(CASE WHEN website <> '' AND NOT regexp_full_match(website, '[ \t\r\n]+') AND regexp_matches(website, '(^[ \t\r\n])|([ \t\r\n]$)') THEN 1 END) AS padded_count FROM asset_facilities
UNION ALL
SELECT 'network_ixlan_connections' AS table_name, 'ipaddr4' AS column_name, count(*) AS row_count, count(*) - count(ipaddr4) AS null_count, count(CASE WHEN ipaddr4 = '' THEN 1 END) AS empty_count, count(CASE WHEN ipaddr4 <> '' AND regexp_full_match(ipaddr4, '[ \t\r\n]+') THEN 1 END) AS whitespace_only_count, count(CASE WHEN ipaddr4 <> '' AND NOT regexp_full_match(ipaddr4, '[ \t\r\n]+') AND regexp_matches(ipaddr4, '(^[ \t\r\n])|([ \t\r\n]$)') THEN 1 END) AS padded_count FROM network_ixlan_connections
UNION ALL
SELECT 'network_ixlan_connections' AS table_name, 'ipaddr6' AS column_name, count(*) AS row_count, count(*) - count(ipaddr6) AS null_count, count(CASE WHEN ipaddr6 = '' THEN 1 END) AS empty_count, count(CASE WHEN ipaddr6 <> '' AND regexp_full_match(ipaddr6, '[ \t\r\n]+') THEN 1 END) AS whitespace_only_count, count(CASE WHEN ipaddr6 <> '' AND NOT regexp_full_match(ipaddr6, '[ \t\r\n]+') AND regexp_matches(ipaddr6, '(^[ \t\r\n])|([ \t\r\n]$)') THEN 1 END) AS padded_count FROM network_ixlan_connections
UNION ALL
SELECT 'network_ixlan_connections' AS table_name, 'notes' AS column_name, count(*) AS row_count, count(*) - count(notes) AS null_count, count(CASE WHEN notes = '' THEN 1 END) AS empty_count, count(CASE WHEN notes <> '' AND regexp_full_match(notes, '[ \t\r\n]+') THEN 1 END) AS whitespace_only_count, count(CASE WHEN notes <> '' AND NOT regexp_full_match(notes, '[ \t\r\n]+') AND regexp_matches(notes, '(^[ \t\r\n])|([ \t\r\n]$)') THEN 1 END) AS padded_count FROM network_ixlan_connections
