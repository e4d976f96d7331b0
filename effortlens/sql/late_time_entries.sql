SELECT j.note_id, j.iid, j.author AS spender, j.spent_date,
       timezone('Europe/Helsinki', timezone('UTC', j.created_utc)) AS created_local,
       CAST(CAST(timezone('Europe/Helsinki', timezone('UTC', j.created_utc)) AS DATE) - j.spent_date AS INTEGER) AS lag_days,
       j.seconds AS timespent_s
FROM entry_status j
WHERE NOT j.cancelled AND j.iid IN (SELECT iid FROM ci) AND j.spent_date IS NOT NULL
  AND strftime(j.spent_date, '%Y-%m') < strftime(CAST(timezone('Europe/Helsinki', timezone('UTC', j.created_utc)) AS DATE), '%Y-%m')
