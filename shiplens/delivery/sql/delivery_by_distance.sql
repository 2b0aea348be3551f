-- Delivery days and lateness per 250 km from seller to customer.
-- uses: routed_shipments, zip_centroids
WITH measured AS (
    SELECT
        delivery_days,
        latency_days,
        sin(radians(there.lat - here.lat) / 2) ** 2
            + cos(radians(here.lat)) * cos(radians(there.lat))
            * sin(radians(there.lng - here.lng) / 2) ** 2 AS haversine,
        2 * 6371 * atan2(sqrt(haversine), sqrt(abs(1 - haversine))) AS km
    FROM routed_shipments
    LEFT JOIN zip_centroids AS here ON here.zip_code_prefix = seller_zip_code_prefix
    LEFT JOIN zip_centroids AS there ON there.zip_code_prefix = customer_zip_code_prefix
)
SELECT
    floor(km / 250)::BIGINT * 250 AS band_km,
    count(*) AS shipments,
    avg(km) AS avg_distance_km,
    avg(delivery_days) AS avg_delivery_days,
    avg((latency_days > 0)::INT) AS late_share
FROM measured
GROUP BY ALL
