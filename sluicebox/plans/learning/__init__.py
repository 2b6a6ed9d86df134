"""Thresholds, weights, estimates and rules learned from trip data."""
