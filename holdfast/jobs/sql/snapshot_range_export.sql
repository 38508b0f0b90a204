SELECT path, regexp_extract(path, '([^/]+)/*$', 1) AS leaf, value, modify_index
FROM kv_snapshot WHERE starts_with(path, 'prod/')
