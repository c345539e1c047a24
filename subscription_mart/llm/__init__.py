"""Preparation of language-model training text: scoring, filtering, de-duplication, sharding and tokenizing."""
