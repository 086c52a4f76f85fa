-- Current votes per voter by direction, with first and last vote time.
WITH votes AS (
  SELECT post_id, username, is_up, voted_at, fetch_seq FROM (
    SELECT *, row_number() OVER (PARTITION BY post_id, username
      ORDER BY fetch_seq DESC, is_up DESC NULLS LAST, voted_at DESC NULLS LAST) AS rn
    FROM vote_log) WHERE rn = 1)
SELECT username, count(*) AS votes, count(*) FILTER (WHERE is_up) AS up_votes,
       count(*) FILTER (WHERE NOT is_up) AS down_votes, min(voted_at) AS first_voted_at, max(voted_at) AS last_voted_at
FROM votes GROUP BY username
