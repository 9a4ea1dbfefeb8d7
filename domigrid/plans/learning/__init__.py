"""Machine learning jobs on address data, for cases that rules and polygons cannot resolve."""
