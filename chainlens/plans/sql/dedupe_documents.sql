-- uses: labels
SELECT source_index, doc_id, body FROM docs_d
