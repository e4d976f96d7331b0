SELECT iid, CAST(quantile_disc(y, 0.5) AS INTEGER) AS year
FROM (
    SELECT iid, year(created_utc) AS y FROM ci
    UNION ALL
    SELECT n.iid, coalesce(year(v.spent_date), year(n.created_utc)) AS y
    FROM cn n LEFT JOIN valid v ON v.note_id = n.note_id
    WHERE n.iid IN (SELECT iid FROM ci)
      AND n.body IS NOT NULL
      AND regexp_replace(n.body, '^\s+|\s+$', '', 'g') <> ''
      AND regexp_extract(n.body, '^\s*(\S+)', 1) NOT IN ('assigned', 'changed', 'subtracted')
      AND left(regexp_replace(n.body, '^\s+', ''), 1) <> '/'
)
GROUP BY iid
