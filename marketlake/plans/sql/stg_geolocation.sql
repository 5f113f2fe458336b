SELECT * FROM stg_geolocation
