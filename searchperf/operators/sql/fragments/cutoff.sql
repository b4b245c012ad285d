TIMESTAMP '2024-02-10 18:30:00'
