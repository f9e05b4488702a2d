"""Detail and summary reports on the purchasing platform."""
