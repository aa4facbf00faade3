SELECT file_id,
       nullif(fields[list_position(header, 'cid')], '') AS cid,
       nullif(fields[list_position(header, 'review_str')], '') AS review_str,
       nullif(fields[coalesce(list_position(header, 'id_review'),
                              list_position(header, 'review_id'))], '') AS id_review
FROM {{csv_records}}
WHERE dataset = 'movie_review'
