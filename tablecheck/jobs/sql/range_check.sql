SELECT * FROM item_master WHERE msdsnum NOT BETWEEN 800 AND 1000
