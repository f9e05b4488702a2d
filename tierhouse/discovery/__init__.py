"""Data profiling to discover undeclared keys, foreign keys, functional dependencies and measure grain.

Discovery relies on the data alone, not on names or declared constraints. Each search prunes candidates
with cheap checks first, then verifies the remaining ones against the full dataset.
"""
