WITH repaired AS (
    SELECT product_sku, regexp_replace(
        regexp_replace(product_sku, '^[\s\v\x1c-\x1f\x85\pZ]+|[\s\v\x1c-\x1f\x85\pZ]+$', '', 'g'),
        '^(\d+)\.0+$', '\1') AS sku
    FROM reviews_raw WHERE product_sku NOT IN ${distinct_keys}
)
SELECT *, count(*) AS reviews FROM repaired WHERE sku IN ${distinct_keys} GROUP BY ALL
