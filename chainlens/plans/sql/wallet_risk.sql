-- uses: chain risk
SELECT c.cluster_id, arg_min(r.address, (-r.score, r.address)) AS address, max(r.score) AS score
FROM risk r JOIN clusters c USING (address) GROUP BY c.cluster_id
