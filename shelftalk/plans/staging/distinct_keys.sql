SELECT DISTINCT sku FROM ${filter_valid_key}
