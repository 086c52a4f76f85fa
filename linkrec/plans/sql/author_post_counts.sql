-- Current posts, front-page posts and points per author.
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
SELECT author, count(*) AS posts, count(*) FILTER (WHERE is_on_main) AS main_posts,
       CAST(coalesce(sum(points), 0) AS BIGINT) AS total_points FROM posts GROUP BY author
