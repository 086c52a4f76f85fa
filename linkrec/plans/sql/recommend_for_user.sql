-- Ten best posts for the default user.
WITH all_scores AS (
  SELECT m.username, f.id AS post_id,
         list_reduce(list_transform(range(1, len(u.features) + 1),
                     lambda i: u.features[i]::DOUBLE * f.features[i]::DOUBLE), lambda a, b: a + b) AS score
  FROM model_users m JOIN user_factors u ON u.id = m.user_id, item_factors f),
ranked AS (
  SELECT username, post_id, score,
         row_number() OVER (PARTITION BY username ORDER BY score DESC, post_id) AS position
  FROM all_scores)
SELECT username, CAST(position AS INTEGER) AS position, post_id, score FROM ranked WHERE position <= 10 AND username = 'kurier_newsow'
