SELECT 'MIN_LENGTH_CHECK' AS rule_type, itemnum, description, load_date, length(itemnum)::INT AS value_length
FROM item_master WHERE length(itemnum) < 4
UNION ALL
SELECT 'EXACT_LENGTH_CHECK', itemnum, description, load_date, length(itemnum)::INT
FROM item_master WHERE length(itemnum) <> 11
UNION ALL
SELECT 'MAX_LENGTH_CHECK', itemnum, description, load_date, length(description)::INT
FROM item_master WHERE length(description) > 100
