-- Dictionary names with their factor vectors.
SELECT m.username, CAST(m.user_id AS INTEGER) AS user_id, u.features, (SELECT count(*) FROM item_factors) AS n_items
FROM model_users m LEFT JOIN user_factors u ON u.id = m.user_id
