SELECT * FROM blocked
