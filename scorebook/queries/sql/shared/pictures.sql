SELECT folder, file_name, content,
       lower(regexp_extract(file_name, '\.([^.]*)\z', 1)) AS suffix,
       trim(regexp_replace(replace(lower(regexp_replace(file_name, '\.[^.]*\z', '')), '&', 'and'),
                           '[^a-z0-9]+', ' ', 'g')) AS logo_key,
       'image/' || CASE suffix WHEN 'jpg' THEN 'jpeg' WHEN 'svg' THEN 'svg+xml' ELSE suffix END AS mime,
       'data:' || mime || ';base64,' || to_base64(content) AS data_uri
FROM image_files
