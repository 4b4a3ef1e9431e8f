"""Preparing text and vector corpora for training language models.

Each module holds one operation over DataFrames; ``jobs`` applies them to the stored tables.
"""
