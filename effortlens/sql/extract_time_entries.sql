SELECT note_id, iid, author, created_utc AS created_at, direction, duration, date_text,
       CAST(try_strptime(date_text, '%Y-%m-%d') AS DATE) AS spent_date
FROM entry
