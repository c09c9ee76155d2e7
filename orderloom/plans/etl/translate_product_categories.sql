SELECT * FROM english_products
