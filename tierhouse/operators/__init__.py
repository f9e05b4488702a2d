"""Reusable operators for warehouse jobs. All are DataFrame transformations; only ``loading`` writes data."""
