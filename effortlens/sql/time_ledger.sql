SELECT note_id, iid, time_spentat, spender, strftime(CAST(time_spentat AS DATE), '%Y-%m') AS yearmonth,
       timespent_s
FROM ledger
