-- uses: chain
h AS (SELECT DISTINCT number FROM blocks_d),
b AS (SELECT range AS bucket FROM range((SELECT floor(min(number) / 1000)::BIGINT FROM h), (SELECT floor(max(number) / 1000)::BIGINT FROM h)))
SELECT bucket * 1000 AS range_start, count(h.number) AS present
FROM b LEFT JOIN h ON floor(h.number / 1000)::BIGINT = b.bucket GROUP BY bucket HAVING count(h.number) < 1000
