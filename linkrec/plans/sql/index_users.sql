-- Dense ids in binary name order.
WITH users AS (
  SELECT username, CAST(row_number() OVER (ORDER BY username) - 1 AS INTEGER) AS user_id
  FROM (SELECT DISTINCT username FROM vote_log))
SELECT username, user_id FROM users
