"""Operators for preparing language-model training data: quality scoring,
near-duplicate detection, mixing, packing, scanning, fingerprints and sharding
of document tables.  Each module holds one operator and the table query that
applies it to the tables of a folder."""
