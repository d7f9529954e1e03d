"""Declared schemas of the raw tables and readers that apply them."""
