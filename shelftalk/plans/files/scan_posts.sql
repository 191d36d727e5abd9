SELECT * FROM ${formed_posts}
