SELECT file_path, size_bytes, modified_at FROM fx_stage_files WHERE starts_with(file_path, 'fx_rates/2024/02/')
