-- Each category with every listing of a product under it; an empty category keeps one row.
SELECT category, p.* EXCLUDE (response_id, valid, category_ids)
FROM categories LEFT JOIN ${landed_products} p ON valid AND list_contains(category_ids, category_id)
