-- Saved model's error over current votes.
WITH votes AS (
  SELECT post_id, username, is_up, voted_at, fetch_seq FROM (
    SELECT *, row_number() OVER (PARTITION BY post_id, username
      ORDER BY fetch_seq DESC, is_up DESC NULLS LAST, voted_at DESC NULLS LAST) AS rn
    FROM vote_log) WHERE rn = 1),
pairs AS (
  SELECT CAST(m.user_id AS INTEGER) AS user_id, v.post_id,
         CASE WHEN v.is_up THEN 1.0 ELSE -3.0 END::DOUBLE AS rating
  FROM votes v JOIN model_users m USING (username)),
scored AS (
  SELECT p.user_id, p.post_id, p.rating,
         list_reduce(list_transform(range(1, len(u.features) + 1),
                     lambda i: u.features[i]::DOUBLE * f.features[i]::DOUBLE), lambda a, b: a + b) AS prediction
  FROM pairs p JOIN user_factors u ON u.id = p.user_id JOIN item_factors f ON f.id = p.post_id)
SELECT count(*) AS n_scored, avg((rating - prediction) * (rating - prediction)) AS mse FROM scored
