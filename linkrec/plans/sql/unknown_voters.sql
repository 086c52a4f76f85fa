-- Voters the saved dictionary lacks.
WITH votes AS (
  SELECT post_id, username, is_up, voted_at, fetch_seq FROM (
    SELECT *, row_number() OVER (PARTITION BY post_id, username
      ORDER BY fetch_seq DESC, is_up DESC NULLS LAST, voted_at DESC NULLS LAST) AS rn
    FROM vote_log) WHERE rn = 1)
SELECT n.username, (SELECT count(*) FROM votes v WHERE v.username = n.username) AS votes
FROM (SELECT DISTINCT username FROM vote_log) n WHERE n.username NOT IN (SELECT username FROM model_users)
