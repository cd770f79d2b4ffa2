"""Text preprocessing for language model training: extract, filter, deduplicate, redact and pack.

Operators read only the columns they reference, so other columns may have any name. Unless
documented otherwise, an operator returns one row per input row (including duplicates and rows
with a null id), treats null text as empty, and returns an empty DataFrame for empty input.
"""
