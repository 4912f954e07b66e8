"""Operators that prepare text, embeddings and conversations for training language models.

Nothing else in the library depends on this package. ``queries`` applies each operator to one data folder.
"""

from tilewright.session import register_pickle_by_value

register_pickle_by_value(__name__)
