"""Operators that turn raw text, web pages, chats and embeddings into training data for language models.

Nothing else in the library depends on this package. Executor-side code is pickled by value, so
executors need NumPy, pandas and PyArrow but do not need this package installed.
"""

from pyspark import cloudpickle

import tillscope

# Register the whole library, because pickling a class also pulls in every helper its methods reference.
cloudpickle.register_pickle_by_value(tillscope)
