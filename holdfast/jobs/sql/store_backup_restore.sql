SELECT path, value, to_base64(encode(value)) AS value_base64, modify_index, holder FROM kv_snapshot
