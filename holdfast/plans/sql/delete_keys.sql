SELECT path, value, modify_index, holder FROM kv_snapshot
WHERE path NOT IN (SELECT path FROM kv_changes WHERE op = 'DELETE' AND seq > ALL (SELECT modify_index FROM kv_snapshot))
