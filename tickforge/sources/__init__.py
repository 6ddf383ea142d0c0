"""Readers for stored tables, raw trade messages and CSV tick lines."""
