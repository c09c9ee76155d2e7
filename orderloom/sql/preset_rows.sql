-- The rows of `serving` under each of the ready-made filter settings.
SELECT 'states' AS choice, * FROM serving WHERE customer_state = 'XA' OR customer_state IS NULL
UNION ALL
SELECT 'cities', *
FROM serving
WHERE customer_state IN ('XB', 'XC')
    AND (customer_city IN ('ombrelis', 'quelvaça', 'sevrumbe') OR customer_city IS NULL)
