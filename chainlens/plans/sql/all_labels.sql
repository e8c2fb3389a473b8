-- uses: labels
SELECT address, label, category, source, timestamp, note FROM all_label_rows
