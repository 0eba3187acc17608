SELECT * FROM {channels} c
