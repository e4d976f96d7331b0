SELECT n.note_id, n.iid, n.created_utc AS created_at,
       coalesce(timezone('UTC', timezone('Europe/Helsinki', CAST(v.spent_date AS TIMESTAMP))), n.created_utc) AS effective_time
FROM cn n LEFT JOIN valid v ON v.note_id = n.note_id
