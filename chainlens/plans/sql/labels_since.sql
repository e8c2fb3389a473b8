-- uses: labels
dt AS (
  SELECT source_index, doc_id,
    CAST(CASE WHEN source_index = 'twitter' THEN json_extract(body, '$.timestamp') ELSE json_extract(body, '$.data.timestamp') END AS BIGINT) AS t
  FROM docs_d
),
cut AS (
  SELECT t FROM (SELECT t, row_number() OVER (ORDER BY t) AS k, count(*) OVER () AS n FROM (SELECT DISTINCT t FROM dt WHERE t IS NOT NULL))
  WHERE k = (n + 1) // 2
)
SELECT address, label, category, source, timestamp, note FROM all_label_rows WHERE timestamp >= (SELECT t FROM cut)
