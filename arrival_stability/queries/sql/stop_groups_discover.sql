SELECT response_id, split_part(stop_id, ':', 1) AS stop_group_id,
       row_number() OVER (PARTITION BY response_id ORDER BY min(item_no))::INT AS group_no
FROM ${stop_list_items}
WHERE stop_id IS NOT NULL
GROUP BY response_id, stop_group_id
QUALIFY group_no <= 150
