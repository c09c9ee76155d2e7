SELECT
    lower(strip_accents(customer_city)) AS city_key,
    lower(strip_accents(customer_state)) AS state_key,
    count(DISTINCT customer_id) AS customers,
    count(DISTINCT seller_id) AS sellers,
    count(DISTINCT [customer_city, customer_state]) AS spellings
FROM served_rows
GROUP BY city_key, state_key
