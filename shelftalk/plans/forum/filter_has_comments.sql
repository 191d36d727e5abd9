SELECT * FROM ${current_posts} WHERE num_comments > 0
