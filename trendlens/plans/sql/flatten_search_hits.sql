SELECT * FROM {hits} h
