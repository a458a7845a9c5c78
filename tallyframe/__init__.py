"""tallyframe: Spark-native feature engineering, screening and model evaluation for tabular data.

The package turns one-to-many history tables into one wide row per entity, profiles and screens
wide tables, recovers targets hidden in time-shifted row copies, and trains and evaluates tree
models with Spark MLlib. Every operator takes and returns DataFrames or Columns and leaves the
physical plan to Catalyst and adaptive query execution.

Layout:

- ``sources``: declared schemas, table readers, stage storage with completion markers.
- ``functions``: Column-level building blocks (safe ratios, flags, row statistics, moments).
- ``operators``: DataFrame operators (rollups, joins, history windows, profiles, screens,
  shifted-sequence matching, encoders, evaluation, models).
- ``plans``: the two workloads (credit default, value prediction) assembled from operators.
- ``streaming``: incremental rollups over tables that arrive as streams.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
