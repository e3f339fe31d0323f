"""Preparation of text corpora for language-model training.

Every operator takes and returns DataFrames: near-duplicate removal, personal
data, token counts, fingerprints, quality rules, recurring lines, sharding,
packing, license notices and mixing of sources.  ``jobs`` holds one function
of (spark, tables_dir) for each of them over a stored ``documents`` table.
"""
