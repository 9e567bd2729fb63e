"""Operators for preparing language-model training data: filtering, de-duplication, scoring, sharding and packing."""
