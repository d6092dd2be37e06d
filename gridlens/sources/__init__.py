"""Readers and writers for input tables, landing files, archives and stored results."""
