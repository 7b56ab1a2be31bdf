"""Text corpus preprocessing for language model training.

Every operator takes and returns DataFrames. Spark handles partitioning, shuffles and joins; within
a task, text is processed as NumPy arrays in batches of a few megabytes. Nothing else in askledger
depends on this package.
"""

from askledger.models.generation import register_module_by_value

register_module_by_value(__name__)
