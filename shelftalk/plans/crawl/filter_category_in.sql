SELECT * EXCLUDE (response_id, valid, category_ids) FROM ${landed_products}
WHERE valid AND list_has_any(category_ids, (SELECT list(category_id) FROM categories))
