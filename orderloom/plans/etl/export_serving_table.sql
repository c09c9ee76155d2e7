SELECT *
FROM ({{backfill_order_data}})
WHERE coalesce(length(COLUMNS('_(id|status|city|state|name)$')), 0) <= 255
    AND isinf(total_price) IS NOT TRUE
