"""Build the medallion layers, from bronze to the gold view."""
