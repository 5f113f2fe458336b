SELECT * FROM int_product_with_translation
