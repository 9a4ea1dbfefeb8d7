"""Ingestion jobs for archives, shapefiles, CSV, open data releases and geometry text."""
