SELECT i.iid, i.title, greatest(i.created_utc, coalesce(max(n.created_utc), i.created_utc)) AS last_activity,
       CAST(floor(epoch_us(r.t - greatest(i.created_utc, coalesce(max(n.created_utc), i.created_utc))) / 86400e6) AS INTEGER) AS idle_days
FROM ci i
LEFT JOIN cn n ON n.iid = i.iid
CROSS JOIN (SELECT greatest((SELECT max(created_utc) FROM ci), (SELECT max(created_utc) FROM cn)) AS t) r
WHERE i.state = 'opened'
GROUP BY i.iid, i.title, i.created_utc, r.t
HAVING greatest(i.created_utc, coalesce(max(n.created_utc), i.created_utc)) < r.t - INTERVAL 180 DAY
