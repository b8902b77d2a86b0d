-- Wrapping a value in a list makes null count as a value.
SELECT itemnum, load_date, count(*) AS row_count, count(DISTINCT i) AS version_count,
       concat_ws(',',
           CASE WHEN count(DISTINCT [description]) > 1 THEN 'description' END,
           CASE WHEN count(DISTINCT [rotating]) > 1 THEN 'rotating' END,
           CASE WHEN count(DISTINCT [lottype]) > 1 THEN 'lottype' END,
           CASE WHEN count(DISTINCT [capitalized]) > 1 THEN 'capitalized' END,
           CASE WHEN count(DISTINCT [msdsnum]) > 1 THEN 'msdsnum' END,
           CASE WHEN count(DISTINCT [outside]) > 1 THEN 'outside' END) AS differing_columns
FROM item_master i
WHERE itemnum IS NOT NULL AND load_date IS NOT NULL
GROUP BY itemnum, load_date
HAVING count(*) > 1
