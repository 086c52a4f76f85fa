-- Current comments, threads, replies and points per commenter.
WITH comments AS (
  SELECT post_id, comment_id, username, content, raw_content, plus_points, minus_points, commented_at,
         comment_index, parent_id FROM (
    SELECT *, row_number() OVER (PARTITION BY post_id, comment_id ORDER BY fetch_seq DESC,
      parent_id DESC NULLS LAST, username DESC NULLS LAST, content DESC NULLS LAST, raw_content DESC NULLS LAST,
      plus_points DESC NULLS LAST, minus_points DESC NULLS LAST, commented_at DESC NULLS LAST,
      comment_index DESC NULLS LAST) AS rn
    FROM comment_log) WHERE rn = 1)
SELECT username, count(*) AS comments, count(*) FILTER (WHERE parent_id IS NULL) AS threads,
       count(*) FILTER (WHERE parent_id IS NOT NULL) AS replies,
       CAST(coalesce(sum(plus_points), 0) AS BIGINT) AS plus_total, CAST(coalesce(sum(minus_points), 0) AS BIGINT) AS minus_total
FROM comments GROUP BY username
