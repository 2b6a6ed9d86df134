"""Scorecards, quality gates and rule failure diagnostics."""
