SELECT * FROM tip_statistics
