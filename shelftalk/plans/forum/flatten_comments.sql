SELECT * EXCLUDE parent_author FROM ${placed_comments}
