SELECT feature, row_count, center, spread FROM training_numbers
