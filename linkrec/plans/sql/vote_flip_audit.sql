-- Votes written in both directions.
WITH votes AS (
  SELECT post_id, username, is_up, voted_at, fetch_seq FROM (
    SELECT *, row_number() OVER (PARTITION BY post_id, username
      ORDER BY fetch_seq DESC, is_up DESC NULLS LAST, voted_at DESC NULLS LAST) AS rn
    FROM vote_log) WHERE rn = 1)
, w AS (SELECT DISTINCT post_id, username, is_up, fetch_seq FROM vote_log),
k AS (SELECT post_id, username, count(*) FILTER (WHERE is_up) AS up_writes, count(*) FILTER (WHERE NOT is_up) AS down_writes
      FROM w GROUP BY post_id, username)
SELECT k.post_id, k.username, k.up_writes, k.down_writes, v.is_up AS final_is_up
FROM k JOIN votes v USING (post_id, username) WHERE k.up_writes > 0 AND k.down_writes > 0
