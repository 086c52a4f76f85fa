-- Names of the model's user ids.
SELECT CAST(f.id AS INTEGER) AS id, m.username FROM user_factors f LEFT JOIN model_users m ON m.user_id = f.id
