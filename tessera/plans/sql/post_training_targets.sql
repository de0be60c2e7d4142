-- Log-scale view targets of training posts.
SELECT id, views, ln(views + 101.0) AS transformed_views
FROM (SELECT DISTINCT id, views FROM posts_train)
WHERE views IS NOT NULL AND views + 101 > 0
