"""Incremental processing of arriving extracts with Structured Streaming.

Extract files land in a folder; a file stream picks them up in arrival
order, a few files per micro-batch, and each micro-batch is cleaned and
merged into stored tables. Progress lives in the stream's checkpoint, and
every write is keyed by the micro-batch id, so a stopped stream resumes
without losing or double-counting an extract.
"""
