SELECT * FROM {recommendations} r
