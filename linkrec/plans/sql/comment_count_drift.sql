-- Listing comment count against stored comments per post.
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
  FROM posts_raw),
comments AS (
  SELECT post_id, comment_id, username, content, raw_content, plus_points, minus_points, commented_at,
         comment_index, parent_id FROM (
    SELECT *, row_number() OVER (PARTITION BY post_id, comment_id ORDER BY fetch_seq DESC,
      parent_id DESC NULLS LAST, username DESC NULLS LAST, content DESC NULLS LAST, raw_content DESC NULLS LAST,
      plus_points DESC NULLS LAST, minus_points DESC NULLS LAST, commented_at DESC NULLS LAST,
      comment_index DESC NULLS LAST) AS rn
    FROM comment_log) WHERE rn = 1)
SELECT p.post_id, p.comment_count AS page_count, CAST(coalesce(c.n, 0) AS BIGINT) AS stored_count,
       CAST(p.comment_count AS BIGINT) - coalesce(c.n, 0) AS drift
FROM posts p LEFT JOIN (SELECT post_id, count(*) AS n FROM comments GROUP BY post_id) c USING (post_id)
