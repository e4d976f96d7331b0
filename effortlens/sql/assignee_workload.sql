SELECT a.assignee, count(*) AS n_open, CAST(sum(a.inferred) AS BIGINT) AS inferred_s,
       CAST(sum(coalesce(r.recent, 0)) AS BIGINT) AS recent_s
FROM (
    SELECT DISTINCT i.iid, u.assignee,
           greatest(CASE WHEN i.time_stats.time_estimate > 0 THEN i.time_stats.time_estimate
                         ELSE CASE s.size WHEN '0-G' THEN 3600 WHEN '1-S' THEN 57600 WHEN '2-M' THEN 288000
                                          WHEN '3-L' THEN 1152000 ELSE 0 END END,
                    i.time_stats.total_time_spent) AS inferred
    FROM ci i
    JOIN (SELECT iid, x.assignee FROM ci, unnest(list_transform(assignees, lambda p: p.username)) AS x(assignee)) u
      ON u.iid = i.iid
    LEFT JOIN (SELECT iid, string_agg(CASE WHEN kind = 'size' THEN string_split(label, '::')[2] END, '+' ORDER BY pos) AS size
               FROM labelled GROUP BY iid) s ON s.iid = i.iid
    WHERE i.state = 'opened' AND u.assignee <> ''
) a
LEFT JOIN (SELECT iid, sum(timespent_s) AS recent FROM ledger
           WHERE time_spentat >= (SELECT max(time_spentat) FROM ledger) - INTERVAL 90 DAY GROUP BY iid) r
  ON r.iid = a.iid
GROUP BY a.assignee
