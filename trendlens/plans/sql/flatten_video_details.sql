SELECT * FROM {details} d
