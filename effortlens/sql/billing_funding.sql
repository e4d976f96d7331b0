SELECT i.iid,
       coalesce(arg_max(string_split(l.label, '::')[2], l.pos)
                    FILTER (WHERE len(string_split(l.label, '::')) = 2 AND string_split(l.label, '::')[1] = 'Funding'),
                'unknown') AS funding
FROM ci i LEFT JOIN (SELECT iid, x.label, x.pos FROM ci, unnest(labels) WITH ORDINALITY AS x(label, pos)) l
  ON l.iid = i.iid
GROUP BY i.iid
