-- uses: chain
SELECT address, cluster_id FROM clusters
