"""Data quality operators applied to a second dataset: customer order lines."""
