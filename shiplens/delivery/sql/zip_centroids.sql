-- Each zip prefix's median position and most frequent state.
WITH points AS (
    SELECT
        geolocation_zip_code_prefix AS zip_code_prefix,
        try_cast(regexp_extract(geolocation_lat, '^-?\d+(\.\d+)?$') AS DOUBLE) AS lat,
        try_cast(regexp_extract(geolocation_lng, '^-?\d+(\.\d+)?$') AS DOUBLE) AS lng,
        geolocation_state AS state
    FROM (SELECT DISTINCT * FROM raw_geolocation)
    WHERE zip_code_prefix IS NOT NULL AND abs(lat) <= 90 AND abs(lng) <= 180
)
SELECT
    zip_code_prefix,
    count(*) AS point_count,
    median(lat) AS lat,
    median(lng) AS lng,
    first(state ORDER BY votes DESC, state) AS state
FROM (SELECT *, count(state) OVER (PARTITION BY zip_code_prefix, state) AS votes FROM points)
GROUP BY ALL
