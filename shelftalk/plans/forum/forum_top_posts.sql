SELECT p.*, post_rank FROM ${project_posts} p JOIN ${top_posts} USING (id)
