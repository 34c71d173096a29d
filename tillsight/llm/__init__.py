"""Jobs that turn raw documents and conversations into training data for language models.

Each module holds one operator on DataFrames; ``jobs`` applies them to the
tables of a folder.  ``batches``, ``words``, ``stored`` and ``components`` are
the parts they share.
"""
