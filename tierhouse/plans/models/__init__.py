"""Jobs that build wide tables and dimensions and publish their downstream reports."""
