SELECT file_path, kind, written_at, size_bytes FROM stored_files
WHERE kind IN ('graph', 'checkpoint') AND NOT EXISTS (
    SELECT 1 FROM kv_changes
    WHERE value = file_path AND op <> 'DELETE' AND abs(epoch_us(ts) - epoch_us(written_at)) <= 60000000
      AND abs(epoch_us(ts) - epoch_us(received_at)) <= 600000000
)
