SELECT * FROM dsongs
