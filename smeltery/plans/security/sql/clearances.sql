SELECT * FROM (VALUES ('unclassified', 1), ('confidential', 2), ('secret', 3), ('top_secret', 4))
    clearances(label, rank)
