SELECT user_id, click_count, purchase_count FROM gold
