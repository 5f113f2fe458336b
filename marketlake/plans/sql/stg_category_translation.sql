SELECT * FROM stg_category_translation
