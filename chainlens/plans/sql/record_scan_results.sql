-- uses: defi
owners AS (SELECT contract, arg_min(symbol, gecko_id) AS symbol, arg_min(name, gecko_id) AS name FROM protocols WHERE contract IS NOT NULL GROUP BY contract),
best AS (
  SELECT contract, source, data FROM (
    SELECT *, row_number() OVER (PARTITION BY contract, source ORDER BY scanned_at DESC, data) AS rn FROM valid_reports
  ) WHERE rn = 1
)
SELECT b.contract, b.source, o.symbol, o.name, b.data FROM best b JOIN owners o USING (contract)
