WITH gaps AS (
    SELECT source_stop_id, stop_id, ingestion_timestamp, count(*) AS row_count
    FROM raw_departure_snapshots
    WHERE stop_group_id IS NULL
    GROUP BY ALL
),
described AS (
    SELECT gaps.*, described_at, places[1] AS whole,
           [point FOR point IN places[2:] IF point.id = gaps.stop_id][-1] AS point
    FROM gaps
    ASOF LEFT JOIN ${stop_descriptions} AS descriptions
      ON descriptions.stop_id = source_stop_id AND described_at <= ingestion_timestamp
)
SELECT * EXCLUDE (whole, point), whole.id AS stop_group_id, whole.name AS stop_group_name, whole.city AS stop_city,
       point.name AS boarding_point_name,
       coalesce(point, whole).latitude AS stop_latitude, coalesce(point, whole).longitude AS stop_longitude
FROM described
