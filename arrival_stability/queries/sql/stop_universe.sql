WITH discovered AS (
    SELECT stop_group_id AS id
    FROM ${stop_groups_discover} JOIN stop_list_responses USING (response_id)
    QUALIFY rank() OVER (ORDER BY fetched_at DESC, response_id DESC) = 1
)
SELECT id AS stop_id, configured.id IS NOT NULL AS is_configured, discovered.id IS NOT NULL AS is_discovered
FROM ${configured_stop_ids} AS configured FULL JOIN discovered USING (id)
