SELECT itemnum, load_date, count(*) AS row_count FROM item_master GROUP BY ALL HAVING count(*) > 1
