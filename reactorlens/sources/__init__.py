"""Readers for the plant tables and the raw CSV deliveries."""
