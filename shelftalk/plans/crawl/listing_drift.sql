WITH keyed AS (
    SELECT source, i.request_key, total,
        if(source = 'products', item ->> '$.sku', item ->> '$.id') AS item_key
    FROM ${landed_items} i JOIN ${valid_page_prefix} USING (source, response_id)
)
SELECT source, request_key, count(*) AS items,
    count(item_key) - count(DISTINCT item_key) AS repeated_items,
    min(total) AS lowest_total, max(total) AS highest_total
FROM keyed GROUP BY source, request_key
HAVING repeated_items > 0 OR lowest_total < highest_total
