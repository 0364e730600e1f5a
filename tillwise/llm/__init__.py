"""Prepare web text as training data for language models, from archives and pages to packed token sequences.

Nothing else in the library depends on this package. See the package's ``README.md`` for its operators.
"""
