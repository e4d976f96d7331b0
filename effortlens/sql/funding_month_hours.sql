SELECT d.funding, strftime(CAST(l.time_spentat AS DATE), '%Y-%m') AS yearmonth, sum(l.timespent_s) / 3600.0 AS hours
FROM ledger l
JOIN (SELECT i.iid, string_agg(CASE WHEN lb.kind = 'funding' THEN string_split(lb.label, '::')[2] END, '+' ORDER BY lb.pos) AS funding
      FROM ci i LEFT JOIN labelled lb ON lb.iid = i.iid GROUP BY i.iid) d ON d.iid = l.iid
GROUP BY ALL
