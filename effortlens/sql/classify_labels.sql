SELECT iid, CAST(pos AS INTEGER) AS pos, label, kind,
       CASE WHEN kind IN ('other', 'malformed') THEN NULL
            WHEN contains(label, '::') THEN string_split(label, '::')[2]
            ELSE string_split(label, ':')[2] END AS value
FROM labelled
