SELECT * EXCLUDE (n_fields)
FROM {{purchases_by_position}}
QUALIFY bool_and(n_fields = 8) OVER (PARTITION BY file_id)
