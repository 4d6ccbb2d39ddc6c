WITH latest AS (FROM ${stop_descriptions} QUALIFY described_at = max(described_at) OVER (PARTITION BY stop_id)),
numbered AS (SELECT *, unnest(if(len(places) = 1, [0], range(1, len(places))))::INT AS point_no FROM latest),
paired AS (SELECT *, places[1] AS whole, if(point_no > 0, places[point_no + 1], NULL) AS point FROM numbered)
SELECT stop_id, point_no, described_at AS fetched_at, whole.id AS stop_group_id, whole.name AS stop_group_name,
       whole.code AS stop_code, whole.url, whole.city, whole.is_station, whole.is_accessible,
       whole.latitude, whole.longitude,
       point.id AS point_id, point.name AS point_name, point.sub_name AS point_sub_name,
       point.code AS point_stop_code, point.url AS point_url, point.is_accessible AS point_is_accessible,
       point.latitude AS point_latitude, point.longitude AS point_longitude
FROM paired
