"""Readers and writers for input tables, source files, databases and warehouse tables."""
