"""recallkit: Spark jobs for spaced-repetition study data.

Loads review, card and note exports incrementally with high-watermarks and keyed upserts,
normalises their units, cleans note text and tags its language with models trained on
Spark, and builds a per-review learning-progress report with joins and window functions.
"""

__version__ = "0.1.0"
