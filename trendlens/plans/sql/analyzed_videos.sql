SELECT * FROM {analyzed} a
