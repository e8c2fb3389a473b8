-- uses: defi
SELECT DISTINCT gecko_id FROM providers WHERE gecko_id IS NOT NULL AND gecko_id NOT IN (SELECT gecko_id FROM protocols)
