-- Fetches and replays per URL.
SELECT url, count(*) AS rows, count(DISTINCT fetch_seq) AS fetches,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT url AS u2, body, fetch_seq, fetched_at FROM responses) d WHERE d.u2 = r.url) AS replays,
       min(fetch_seq) AS first_seq, max(fetch_seq) AS last_seq
FROM responses r GROUP BY url
