WITH offered AS (
    SELECT *, coalesce(list_sort(list_distinct(
        [lower(s) FOR s IN handover_services IF s <> '' AND NOT is_removed]
    )), []) AS services
    FROM applicable_updates
),
paired AS (
    SELECT *, lag(update_id) OVER in_time AS previous_update_id, lag(services) OVER in_time AS had
    FROM offered
    WINDOW in_time AS (PARTITION BY place_id ORDER BY changed_at, update_id)
)
SELECT update_id, place_id, changed_at, previous_update_id,
    [s FOR s IN services IF NOT list_contains(had, s)] AS started,
    [s FOR s IN had IF NOT list_contains(services, s)] AS stopped
FROM paired
WHERE services <> had
