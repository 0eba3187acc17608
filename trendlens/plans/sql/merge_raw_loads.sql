SELECT * FROM {current} c
