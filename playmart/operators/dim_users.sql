SELECT * FROM dusers
