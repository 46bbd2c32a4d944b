-- include: _star_model
SELECT zip AS zip_code_prefix, latitude, longitude, city, state FROM d_geo_one
