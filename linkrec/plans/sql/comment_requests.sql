-- One post-page request per current post at its normalised URL.
WITH posts_raw AS (
  SELECT post_id, title, description, author, tags, url, points, comment_count, published_at, is_on_main, fetch_seq FROM (
    SELECT *, row_number() OVER (PARTITION BY post_id ORDER BY fetch_seq DESC,
      is_on_main DESC NULLS LAST, title DESC NULLS LAST, description DESC NULLS LAST, author DESC NULLS LAST,
      tags DESC NULLS LAST, url DESC NULLS LAST, points DESC NULLS LAST, comment_count DESC NULLS LAST,
      published_at DESC NULLS LAST) AS rn
    FROM post_log) WHERE rn = 1)
SELECT 'comments' AS kind, replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(url_encode(regexp_replace(url, '/+$', '')), '%2F', '/'), '%21', '!'), '%24', '$'), '%26', '&'), '%27', ''''), '%28', '('), '%29', ')'), '%2A', '*'), '%2B', '+'), '%2C', ','), '%3B', ';'), '%3D', '='), '%3A', ':'), '%40', '@') || '/' AS url, post_id, CAST(NULL AS BOOLEAN) AS is_on_main, CAST(NULL AS BOOLEAN) AS is_up FROM posts_raw
