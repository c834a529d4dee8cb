"""Jobs that turn raw documents into training data: filters, deduplication, tokens, packing, search.

Nothing else in the library imports this subpackage.
"""
