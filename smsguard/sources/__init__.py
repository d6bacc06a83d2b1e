"""Readers for the message tables and for raw CSV upload lines."""
