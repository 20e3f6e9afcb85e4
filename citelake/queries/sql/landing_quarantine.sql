-- uses: checked_files
SELECT file_name, reason, size_bytes, landed_at FROM checked_files WHERE reason IS NOT NULL
