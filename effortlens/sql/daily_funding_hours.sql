SELECT v.author, strftime(coalesce(v.spent_date, CAST(v.created_utc AS DATE)), '%Y-%m') AS month,
       coalesce(v.spent_date, CAST(v.created_utc AS DATE)) AS date, f.funding, sum(v.seconds) / 3600.0 AS hours
FROM valid v
JOIN (SELECT i.iid,
             coalesce(arg_max(string_split(x.label, '::')[2], x.pos)
                          FILTER (WHERE len(string_split(x.label, '::')) = 2 AND string_split(x.label, '::')[1] = 'Funding'),
                      'unknown') AS funding
      FROM ci i LEFT JOIN (SELECT iid, l.label, l.pos FROM ci, unnest(labels) WITH ORDINALITY AS l(label, pos)) x
        ON x.iid = i.iid
      GROUP BY i.iid) f ON f.iid = v.iid
GROUP BY ALL
