-- Point counts across writes per post.
WITH posts_raw AS (
  SELECT post_id, title, description, author, tags, url, points, comment_count, published_at, is_on_main, fetch_seq FROM (
    SELECT *, row_number() OVER (PARTITION BY post_id ORDER BY fetch_seq DESC,
      is_on_main DESC NULLS LAST, title DESC NULLS LAST, description DESC NULLS LAST, author DESC NULLS LAST,
      tags DESC NULLS LAST, url DESC NULLS LAST, points DESC NULLS LAST, comment_count DESC NULLS LAST,
      published_at DESC NULLS LAST) AS rn
    FROM post_log) WHERE rn = 1),
posts AS (
  SELECT post_id, title, description, author,
         list_sort(list_distinct(list_filter(tags, lambda t: t IS NOT NULL AND t <> ''))) AS tags,
         url, points, comment_count, published_at, is_on_main
  FROM posts_raw)
, f AS (SELECT post_id, min(fetch_seq) AS s FROM post_log GROUP BY post_id)
SELECT l.post_id, count(DISTINCT l.fetch_seq) AS writes,
       max(l.points) FILTER (WHERE l.fetch_seq = f.s) AS first_points,
       any_value(p.points) AS last_points, max(l.points) AS max_points
FROM post_log l JOIN f USING (post_id) JOIN posts p USING (post_id) GROUP BY l.post_id
