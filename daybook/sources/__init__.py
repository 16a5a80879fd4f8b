"""Readers for raw tables, CSV deliveries, uploaded files and exchange-rate responses."""
