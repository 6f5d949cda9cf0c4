"""Operators that prepare text for training language models.

``queries`` applies each of them to a folder of Parquet tables.
"""
