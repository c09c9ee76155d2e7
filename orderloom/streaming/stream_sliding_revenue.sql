SELECT
    to_timestamp((floor(epoch(order_purchase_timestamp) / 21600) - back) * 21600) AS window_start,
    window_start + INTERVAL 24 HOURS AS window_end,
    seller_state,
    count(*) AS events,
    sum(price::DOUBLE + freight_value::DOUBLE) AS revenue
FROM (SELECT *, unnest([0, 1, 2, 3]) AS back FROM decoded_events)
LEFT JOIN shop_sellers USING (seller_id)
WHERE order_purchase_timestamp IS NOT NULL
GROUP BY window_start, seller_state
