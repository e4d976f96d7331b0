SELECT i.iid, CAST(coalesce(sum(l.timespent_s), 0) AS BIGINT) AS ledger_s,
       i.time_stats.total_time_spent AS tracker_s,
       i.time_stats.total_time_spent - CAST(coalesce(sum(l.timespent_s), 0) AS BIGINT) AS diff_s
FROM ci i LEFT JOIN ledger l ON l.iid = i.iid
GROUP BY i.iid, i.time_stats.total_time_spent
