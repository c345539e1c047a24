"""Readers of landed data and writers of published tables."""
