SELECT r.note_id, r.iid, r.author.name AS author, r.created_utc AS created_at,
       count(v.note_id) AS cancelled_entries, CAST(coalesce(sum(v.seconds), 0) AS BIGINT) AS cancelled_s
FROM (SELECT *, lag(created_utc) OVER w AS prev_created, lag(note_id) OVER w AS prev_id
      FROM cn WHERE body = 'removed time spent' AND iid IN (SELECT iid FROM ci)
      WINDOW w AS (PARTITION BY iid ORDER BY created_utc, note_id)) r
LEFT JOIN valid v ON v.iid = r.iid
   AND (v.created_utc < r.created_utc OR (v.created_utc = r.created_utc AND v.note_id < r.note_id))
   AND (r.prev_created IS NULL OR v.created_utc > r.prev_created
        OR (v.created_utc = r.prev_created AND v.note_id > r.prev_id))
GROUP BY r.note_id, r.iid, r.author.name, r.created_utc
