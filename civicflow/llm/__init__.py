"""Preparing text corpora for model training: fingerprints, sharding, tokenising,
quality rules, de-duplication, page extraction, personal data and packing.

Every operator takes a DataFrame with an id and a text column, reads only the columns
it names, and works on whole texts and whole tables.
"""
