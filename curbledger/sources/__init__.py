"""Readers for input tables and raw file deliveries."""
