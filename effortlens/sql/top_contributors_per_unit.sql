SELECT unit, CAST(rank AS INTEGER) AS rank, spender, hours FROM (
    SELECT unit, spender, s / 3600.0 AS hours,
           row_number() OVER (PARTITION BY unit ORDER BY s DESC, encode(spender)) AS rank
    FROM (SELECT d.unit, l.spender, sum(l.timespent_s) AS s
          FROM ledger l
          JOIN (SELECT i.iid, string_agg(CASE WHEN lb.kind = 'unit' THEN string_split(lb.label, '::')[2] END, '+' ORDER BY lb.pos) AS unit
                FROM ci i LEFT JOIN labelled lb ON lb.iid = i.iid GROUP BY i.iid) d ON d.iid = l.iid
          WHERE d.unit IS NOT NULL
          GROUP BY ALL HAVING sum(l.timespent_s) > 0)
) WHERE rank <= 3
