SELECT file_path,
       CASE WHEN contains(file_path, '/') THEN split_part(file_path, '/', 1) ELSE '' END AS prefix,
       octet_length(content) AS size_bytes, modified_at
FROM stage_files
