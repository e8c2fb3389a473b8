-- uses: chain labels
lw AS (SELECT c.cluster_id, l.category AS v FROM all_label_rows l JOIN clusters c USING (address) WHERE l.category IS NOT NULL),
joined AS (SELECT cluster_id, string_agg(v, ',') AS j FROM lw GROUP BY cluster_id),
pieces AS (SELECT cluster_id, unnest(string_split(j, ',')) AS piece FROM joined WHERE j <> ''),
counts AS (SELECT cluster_id, piece, count(*) AS n FROM pieces GROUP BY ALL)
SELECT cluster_id, '{' || string_agg(to_json(piece)::VARCHAR || ':' || n, ',' ORDER BY n DESC, piece) || '}' AS category
FROM counts GROUP BY cluster_id
