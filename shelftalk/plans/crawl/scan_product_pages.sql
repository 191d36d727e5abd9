SELECT * EXCLUDE (valid, category_ids) FROM ${landed_products} WHERE valid
