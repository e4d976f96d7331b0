SELECT i.iid,
       string_agg(CASE WHEN p[1] = 'Unit' THEN p[2] END, '-' ORDER BY pos) AS unit,
       coalesce(string_agg(CASE WHEN p[1] = 'Funding' THEN p[2] END, '-' ORDER BY pos), 'Unknown') AS funding,
       string_agg(CASE WHEN p[1] = 'Status' THEN p[2] END, '-' ORDER BY pos) AS status
FROM ci i
LEFT JOIN (SELECT iid, x.pos, string_split(x.label, '::') AS p
           FROM ci, unnest(labels) WITH ORDINALITY AS x(label, pos)
           WHERE len(string_split(x.label, '::')) = 2) l ON l.iid = i.iid
GROUP BY i.iid
