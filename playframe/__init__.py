"""playframe: basketball statistics feeds turned into analysis-ready Spark tables.

Stored API responses (game finder, player profiles and two play-by-play feeds) are
flattened, cleaned and typed with built-in DataFrame functions.  Every public job is
a function of ``(spark, data_dir)`` returning a DataFrame; the reusable steps behind
them live in ``sources``, ``functions`` and ``operators``.
"""

__version__ = "0.1.0"
