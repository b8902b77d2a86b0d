SELECT * FROM item_master WHERE msdsnum IS NULL
