"""Readers for landed files, published feeds and paginated services."""
