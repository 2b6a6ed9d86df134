"""Taxi trip configuration for the generic operators: schema, rules, layers and analytical queries."""
