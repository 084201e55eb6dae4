SELECT * FROM dtime
