SELECT request_key, page, pos, item ->> '$.sku' AS sku, item ->> '$.name' AS name,
    if(json_type(item, '$.categoryPath') = 'ARRAY',
        to_json([node ->> '$.name' FOR node IN json_extract(item, '$.categoryPath[*]')])::VARCHAR,
        NULL) AS categoryPath_name
FROM ${landed_items} WHERE source = 'products' AND valid
