-- uses: chain
bounds AS (
  SELECT min(number) AS lo, max(number) AS tip,
    (SELECT number FROM (SELECT number, row_number() OVER (ORDER BY number) AS k, count(*) OVER () AS n
       FROM (SELECT DISTINCT number FROM blocks_d)) WHERE k = (n + 1) // 2) AS mid
  FROM blocks_d
)
SELECT CAST(number AS INTEGER) AS height, hash, timestamp AS block_time, transaction_count AS tx_count
FROM blocks_d, bounds WHERE number > lo AND number <= mid AND number <= tip - 6
