SELECT fields[1] AS sku, fields[2] AS name, decimals[3] AS customer_review_average,
    TRY_CAST(trunc(decimals[4]) AS INTEGER) AS customer_review_count, decimals[5] AS regular_price,
    fields[6] AS category_path, fields[7] AS url
FROM ${csv_records} WHERE dataset = 'products'
