"""tablescope: tabular profiling and statistics on Spark.

Every operator takes a Spark DataFrame (plus options) and returns a lazy, tidy,
typed DataFrame. Column statistics are computed from long-form
``(column, value)`` rows so one plan serves tables of any width; every shuffle
is keyed so that a hot value or a hot group is pre-aggregated before it moves.
"""

__all__ = ["roles", "session"]
