"""Jobs that build tables from natural-language report requests."""
