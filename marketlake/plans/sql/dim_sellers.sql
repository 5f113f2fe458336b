SELECT * FROM dim_sellers
