SELECT * EXCLUDE (response_id, valid, category_ids) FROM ${landed_products}
WHERE valid AND list_contains(category_ids, ${category_id})
