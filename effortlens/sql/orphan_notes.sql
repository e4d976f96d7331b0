SELECT note_id, iid, created_utc AS created_at, author.name AS author, body
FROM cn WHERE iid NOT IN (SELECT iid FROM issues)
