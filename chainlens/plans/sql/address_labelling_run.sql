-- uses: chain labels
SELECT c.cluster_id, l.address, l.label, l.source, l.category, l.note, l.timestamp
FROM all_label_rows l LEFT JOIN clusters c USING (address)
