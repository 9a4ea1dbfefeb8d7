"""Jobs that process the postal and administrative polygon layers."""
