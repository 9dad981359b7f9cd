"""Query-level jobs: each takes a SparkSession and the folder holding the input tables.

Shared stages (cleaned ratings, the enriched table, the split, fitted effects) are written
once per session to the shared checkpoint folder and reused by every job that needs them.
"""
