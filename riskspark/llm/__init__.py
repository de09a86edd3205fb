"""Text-corpus operators: cleaning, deduplication, search, sharding and tokenised output.

Each module holds one operator on DataFrames; ``queries`` applies them to the
tables of a data folder. Nothing else in the library imports this subpackage.
"""
