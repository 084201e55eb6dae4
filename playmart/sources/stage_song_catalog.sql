SELECT * FROM ss
