-- Two voter-list requests per post.
SELECT 'voters' AS kind, 'http://links.example/ajax2/links/' || CASE WHEN up THEN 'Upvoters' ELSE 'downvoters' END || '/' || post_id || '/' AS url,
       post_id, CAST(NULL AS BOOLEAN) AS is_on_main, up AS is_up
FROM (SELECT DISTINCT post_id FROM post_log), (VALUES (true), (false)) t(up)
