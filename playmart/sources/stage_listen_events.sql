SELECT * FROM se
