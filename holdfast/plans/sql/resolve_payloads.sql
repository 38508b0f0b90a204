SELECT path, value AS file_path, content IS NOT NULL AS resolved, size_bytes, sha256(content) AS payload_sha256
FROM kv_snapshot LEFT JOIN stored_files f ON value = f.file_path WHERE starts_with(value, 'vault://')
