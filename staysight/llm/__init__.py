"""Training-corpus preparation over a table of documents: deduplication, cleaning, scoring, mixing and token output.

Every operator takes DataFrames and returns DataFrames; ``jobs`` applies them with production settings to the
``documents`` table of a warehouse folder.
"""
