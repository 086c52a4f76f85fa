-- Distinct voter names.
SELECT DISTINCT username FROM vote_log
