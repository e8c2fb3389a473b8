-- uses: defi
SELECT DISTINCT contract, symbol, name FROM protocols p
WHERE NOT EXISTS (SELECT 1 FROM valid_reports r WHERE r.source = 'mythril' AND r.contract = p.contract)
