SELECT file_path, doc_index, document, _loaded_at FROM raw_fx
