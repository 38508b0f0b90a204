SELECT file_path, kind, written_at, size_bytes FROM stored_files
WHERE kind IN ('graph', 'checkpoint') AND written_at < TIMESTAMP '2025-03-07 23:00:00'
  AND NOT EXISTS (SELECT 1 FROM kv_snapshot WHERE value = file_path)
