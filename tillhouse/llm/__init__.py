"""Operators that turn a crawl or a corpus into training data for language models.

Nothing else in the library depends on this package.
"""

from tillhouse.session import register_pickle_by_value

register_pickle_by_value(__name__)
