"""Jobs that index table descriptions and retrieve the tables relevant to report requests."""
