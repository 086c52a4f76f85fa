-- Current up and down votes per post.
WITH votes AS (
  SELECT post_id, username, is_up, voted_at, fetch_seq FROM (
    SELECT *, row_number() OVER (PARTITION BY post_id, username
      ORDER BY fetch_seq DESC, is_up DESC NULLS LAST, voted_at DESC NULLS LAST) AS rn
    FROM vote_log) WHERE rn = 1)
SELECT post_id, count(*) FILTER (WHERE is_up) AS up_votes, count(*) FILTER (WHERE NOT is_up) AS down_votes,
       count(*) AS voters FROM votes GROUP BY post_id
