SELECT * FROM item_master WHERE trim(description, ' ') = ''
