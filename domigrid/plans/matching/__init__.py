"""Jobs that match addresses within and across sources, and to streets and city blocks."""
