SELECT * FROM search_fact WHERE data_date BETWEEN DATE '2024-01-05' AND DATE '2024-02-08'
