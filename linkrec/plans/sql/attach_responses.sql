-- Every landed row paired with each request of exactly the same URL.
WITH posts_raw AS (
  SELECT post_id, title, description, author, tags, url, points, comment_count, published_at, is_on_main, fetch_seq FROM (
    SELECT *, row_number() OVER (PARTITION BY post_id ORDER BY fetch_seq DESC,
      is_on_main DESC NULLS LAST, title DESC NULLS LAST, description DESC NULLS LAST, author DESC NULLS LAST,
      tags DESC NULLS LAST, url DESC NULLS LAST, points DESC NULLS LAST, comment_count DESC NULLS LAST,
      published_at DESC NULLS LAST) AS rn
    FROM post_log) WHERE rn = 1),
requests AS (
  SELECT 'listing' AS kind, 'http://links.example/strona/' || n || '/' AS url, CAST(NULL AS BIGINT) AS post_id,
         true AS is_on_main, CAST(NULL AS BOOLEAN) AS is_up FROM range(1, 21) t(n)
  UNION ALL
  SELECT 'listing', 'http://links.example/wschodzace/strona/' || n || '/', NULL, false, NULL FROM range(1, 101) t(n)
  UNION ALL
  SELECT 'comments', replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(url_encode(regexp_replace(url, '/+$', '')), '%2F', '/'), '%21', '!'), '%24', '$'), '%26', '&'), '%27', ''''), '%28', '('), '%29', ')'), '%2A', '*'), '%2B', '+'), '%2C', ','), '%3B', ';'), '%3D', '='), '%3A', ':'), '%40', '@') || '/', post_id, NULL, NULL FROM posts_raw
  UNION ALL
  SELECT 'voters', 'http://links.example/ajax2/links/' || CASE WHEN up THEN 'Upvoters' ELSE 'downvoters' END || '/' || post_id || '/',
         post_id, NULL, up FROM (SELECT DISTINCT post_id FROM post_log), (VALUES (true), (false)) v(up))
SELECT q.kind, q.url, q.post_id, q.is_on_main, q.is_up, r.body, r.fetch_seq, r.fetched_at
FROM responses r JOIN requests q ON q.url = r.url
