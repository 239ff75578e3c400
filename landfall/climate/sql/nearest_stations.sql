WITH stations AS (
    SELECT DISTINCT struct_pack(city, country, latitude, longitude) AS station, lat, lon
    FROM readings
    WHERE located AND city IS NOT NULL AND country IS NOT NULL
),
distances AS (
    SELECT
        a.station,
        b.station AS near,
        round(2 * 6371000 * asin(sqrt(least(1,
            sin(radians(b.lat - a.lat) / 2) ** 2
            + cos(radians(a.lat)) * cos(radians(b.lat)) * sin(radians(b.lon - a.lon) / 2) ** 2
        ))))::BIGINT AS distance_m
    FROM stations AS a
    JOIN stations AS b ON a.station <> b.station
)
SELECT
    unnest(station),
    (row_number() OVER (PARTITION BY station ORDER BY distance_m, near))::INT AS position,
    near.city AS near_city,
    near.country AS near_country,
    near.latitude AS near_latitude,
    near.longitude AS near_longitude,
    distance_m
FROM distances
QUALIFY position <= 3
