"""Readers of landed tables and writers of published ones."""
