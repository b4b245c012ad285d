DATE '2024-02-08'
