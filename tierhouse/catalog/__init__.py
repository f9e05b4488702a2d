"""Metadata catalog: read, import, render and audit table records, and trace their lineage.

A *workspace* is a DataFrame of files, ``(path, content)``. ``read_catalog`` parses it into a
*catalog* with one row per table. Name matching is exact and case-sensitive, and JSON nulls are
treated as missing values.
"""
