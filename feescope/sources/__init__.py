"""Readers and writers for tables, sheets, reports and published models."""
