TIMESTAMP '2024-02-10 20:00:00'
