"""Test suite for domigrid."""
