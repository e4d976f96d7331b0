SELECT spender, strftime(CAST(time_spentat AS DATE), '%Y-%m') AS yearmonth,
       sum(timespent_s) / 3600.0 AS hours, count(*) AS entries
FROM ledger GROUP BY ALL
