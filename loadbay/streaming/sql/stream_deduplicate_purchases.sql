SELECT DISTINCT * EXCLUDE (file_id, arrived_at) FROM user_purchase_raw
