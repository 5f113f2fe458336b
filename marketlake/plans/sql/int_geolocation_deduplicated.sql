SELECT * FROM int_geolocation_deduplicated
