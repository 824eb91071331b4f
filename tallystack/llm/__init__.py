"""Operators that prepare text for language-model training: filter, deduplicate, scan, mix, pack and format."""
