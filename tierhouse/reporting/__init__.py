"""Reports defined by declarative specs rather than code.

A spec defines a report's columns, filters, grouping, metrics and ranking (``forms``). The ``desk`` module
ingests the sources, builds the wide tables, publishes each spec as its own table and supports extending it later.
``tierhouse.drafting`` converts natural-language requests into the same specs.
"""
