-- uses: labels
SELECT doc_id FROM docs_d WHERE source_index = 'darkweb'
  AND json_extract_string(body, '$.data.info.domain_info.safety.is_safe') IS NOT NULL
  AND json_extract_string(body, '$.data.info.domain_info.category.type') IS NOT NULL
  AND len(list_filter(json_extract_string(body, '$.data.info.cryptocurrency.btc[*].address'), lambda x: x IS NOT NULL)) > 0
