SELECT i.iid,
       string_agg(CASE WHEN kind = 'unit' THEN string_split(label, '::')[2] END, '+' ORDER BY pos) AS unit,
       string_agg(CASE WHEN kind = 'funding' THEN string_split(label, '::')[2] END, '+' ORDER BY pos) AS funding,
       string_agg(CASE WHEN kind = 'status' THEN string_split(label, '::')[2] END, '+' ORDER BY pos) AS status,
       string_agg(CASE WHEN kind = 'imp' THEN string_split(label, ':')[2] END, '+' ORDER BY pos) AS imp,
       string_agg(CASE WHEN kind = 'size' THEN string_split(label, '::')[2] END, '+' ORDER BY pos) AS size,
       string_split(string_agg(CASE WHEN kind = 'unit' THEN string_split(label, '::')[2] END, '+' ORDER BY pos), ':')[1] AS unit1
FROM ci i LEFT JOIN labelled l ON l.iid = i.iid
GROUP BY i.iid
