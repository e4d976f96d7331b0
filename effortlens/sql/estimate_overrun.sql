SELECT i.iid, i.time_stats.time_estimate AS time_estimate, CAST(sum(l.timespent_s) AS BIGINT) AS ledger_s,
       CAST(sum(l.timespent_s) - i.time_stats.time_estimate AS BIGINT) AS overrun_s,
       sum(l.timespent_s) / i.time_stats.time_estimate AS ratio
FROM ci i JOIN ledger l ON l.iid = i.iid
WHERE i.time_stats.time_estimate > 0
GROUP BY i.iid, i.time_stats.time_estimate
HAVING sum(l.timespent_s) > i.time_stats.time_estimate
