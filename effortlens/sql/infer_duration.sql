SELECT iid, size, size_s / 28800.0 AS size_d,
       CAST(greatest(CASE WHEN est > 0 THEN est ELSE size_s END, spent) AS BIGINT) AS duration_inferred_s,
       greatest(CASE WHEN est > 0 THEN est ELSE size_s END, spent) / 28800.0 AS duration_inferred_d
FROM (
    SELECT i.iid, i.time_stats.time_estimate AS est, i.time_stats.total_time_spent AS spent,
           string_agg(CASE WHEN l.kind = 'size' THEN string_split(l.label, '::')[2] END, '+' ORDER BY l.pos) AS size,
           CASE string_agg(CASE WHEN l.kind = 'size' THEN string_split(l.label, '::')[2] END, '+' ORDER BY l.pos)
               WHEN '0-G' THEN 3600 WHEN '1-S' THEN 57600 WHEN '2-M' THEN 288000 WHEN '3-L' THEN 1152000
               ELSE 0 END AS size_s
    FROM ci i LEFT JOIN labelled l ON l.iid = i.iid
    GROUP BY i.iid, i.time_stats.time_estimate, i.time_stats.total_time_spent
)
