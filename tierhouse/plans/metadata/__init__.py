"""Jobs for a warehouse workspace's catalog, lineage and modelling rules."""
