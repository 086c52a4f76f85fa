-- First write and first front-page write of promoted posts.
WITH s AS (
  SELECT post_id, min(fetch_seq) AS first_seq, min(fetch_seq) FILTER (WHERE is_on_main) AS promoted_seq
  FROM post_log GROUP BY post_id HAVING bool_or(is_on_main))
SELECT s.post_id, s.first_seq, s.promoted_seq,
       (SELECT max(points) FROM post_log l WHERE l.post_id = s.post_id AND l.is_on_main AND l.fetch_seq = s.promoted_seq) AS points_at_promotion
FROM s
