SELECT feature, category, category_index, row_count FROM training_codes
