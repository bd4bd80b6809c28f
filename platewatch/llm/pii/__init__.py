"""Detects PII using patterns for fixed-format entities and a skip-chain CRF for context-dependent ones."""
