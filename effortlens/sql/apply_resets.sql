SELECT note_id, iid, created_utc AS created_at, seconds, cancelled FROM entry_status
