SELECT * FROM uncollected
