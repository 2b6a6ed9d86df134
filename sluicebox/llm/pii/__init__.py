"""Detect and redact PII and secrets using regex patterns and a semi-Markov CRF."""
