SELECT response_id, * EXCLUDE (response_id, valid, category_ids) FROM ${landed_products}
