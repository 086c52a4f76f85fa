-- Dictionary id of each current vote.
WITH votes AS (
  SELECT post_id, username, is_up, voted_at, fetch_seq FROM (
    SELECT *, row_number() OVER (PARTITION BY post_id, username
      ORDER BY fetch_seq DESC, is_up DESC NULLS LAST, voted_at DESC NULLS LAST) AS rn
    FROM vote_log) WHERE rn = 1),
users AS (
  SELECT username, CAST(row_number() OVER (ORDER BY username) - 1 AS INTEGER) AS user_id
  FROM (SELECT DISTINCT username FROM vote_log))
SELECT v.post_id, v.username, u.user_id, v.is_up, v.voted_at FROM votes v JOIN users u USING (username)
