"""Operators for preparing text corpora: filtering, de-duplication, redaction, mixing and packing."""
