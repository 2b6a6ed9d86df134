"""Measure the impact of data cleaning by comparing metrics on raw and trusted trips."""
