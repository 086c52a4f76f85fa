-- Vote log as one row per key with its winning fetch_seq.
WITH votes AS (
  SELECT post_id, username, is_up, voted_at, fetch_seq FROM (
    SELECT *, row_number() OVER (PARTITION BY post_id, username
      ORDER BY fetch_seq DESC, is_up DESC NULLS LAST, voted_at DESC NULLS LAST) AS rn
    FROM vote_log) WHERE rn = 1)
SELECT post_id, username, is_up, voted_at, fetch_seq FROM votes
