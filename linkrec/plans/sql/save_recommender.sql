-- The saved dictionary read back.
SELECT username, CAST(user_id AS INTEGER) AS user_id FROM model_users
