-- Distinct votes per hour of vote time.
SELECT date_trunc('hour', voted_at) AS hour, count(DISTINCT (post_id, username)) AS votes,
       count(DISTINCT (post_id, username)) FILTER (WHERE is_up) AS up_votes
FROM vote_log WHERE voted_at IS NOT NULL GROUP BY 1
