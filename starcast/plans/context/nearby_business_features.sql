WITH placed AS (
    SELECT business_id, stars, is_open, radians(latitude) AS lat, radians(longitude) AS lon
    FROM current_businesses
    WHERE latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180
), counted AS (
    SELECT here.business_id,
           count(there.business_id) AS neighbour_count,
           count(*) FILTER (there.is_open = 1) AS open_neighbours,
           avg(there.stars) AS neighbour_stars
    FROM placed AS here
    LEFT JOIN placed AS there
        ON there.lat BETWEEN here.lat - 0.001 AND here.lat + 0.001
        AND there.business_id != here.business_id
        AND pow(sin((there.lat - here.lat) / 2), 2)
            + cos(here.lat) * cos(there.lat) * pow(sin((there.lon - here.lon) / 2), 2)
            <= pow(sin(0.5 / 6371), 2)
    GROUP BY here.business_id
)
SELECT business_id, neighbour_count, open_neighbours, neighbour_stars
FROM current_businesses LEFT JOIN counted USING (business_id)
