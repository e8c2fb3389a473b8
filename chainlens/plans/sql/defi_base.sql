-- Providers from the two listings and protocols from coin details, in DuckDB.
listing_rows AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY listed_on, id ORDER BY name, description, symbol, address, url, chain, gecko_id, cmcId, twitter, category) AS rn
    FROM defi_listing WHERE id IS NOT NULL
  ) WHERE rn = 1
),
existing_providers AS (SELECT * FROM listing_rows WHERE listed_on = (SELECT min(listed_on) FROM defi_listing)),
staged_providers AS (SELECT * FROM listing_rows WHERE listed_on = (SELECT max(listed_on) FROM defi_listing)),
providers AS (
  SELECT id, symbol, name, address, url, description, chain, gecko_id, cmcId AS cmc_id, twitter, category, chains FROM existing_providers
  UNION ALL
  SELECT id, symbol, name, address, url, description, chain, gecko_id, cmcId, twitter, category, chains FROM staged_providers
  WHERE id NOT IN (SELECT id FROM existing_providers)
),
protocols AS (
  SELECT id AS gecko_id, symbol, name,
    try_strptime(nullif(genesis_date, ''), '%Y-%m-%d')::DATE AS genesis_date,
    CASE WHEN categories IS NULL THEN NULL ELSE to_json(list_filter(categories, lambda x: x IS NOT NULL))::VARCHAR END AS category,
    coalesce(description['en'], '') AS description,
    platforms['ethereum'] AS contract
  FROM coin_details
  WHERE id IN (SELECT gecko_id FROM providers WHERE gecko_id IS NOT NULL) AND map_contains(platforms, 'ethereum')
),
valid_reports AS (SELECT * FROM audit_reports WHERE json_valid(data))
