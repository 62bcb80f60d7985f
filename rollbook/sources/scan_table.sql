SELECT * FROM enrollment
