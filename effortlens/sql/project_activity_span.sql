SELECT i.iid, coalesce(n.n_notes, 0) AS n_notes, coalesce(n.n_authors, 0) AS n_authors,
       n.first_note_at, n.last_note_at, coalesce(l.n_entries, 0) AS n_entries,
       CAST(coalesce(l.ledger_s, 0) AS BIGINT) AS ledger_s
FROM ci i
LEFT JOIN (SELECT iid, count(*) AS n_notes, count(DISTINCT author.name) AS n_authors,
                  min(created_utc) AS first_note_at, max(created_utc) AS last_note_at
           FROM cn GROUP BY iid) n ON n.iid = i.iid
LEFT JOIN (SELECT iid, count(*) AS n_entries, sum(timespent_s) AS ledger_s FROM ledger GROUP BY iid) l ON l.iid = i.iid
