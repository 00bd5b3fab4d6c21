"""tesela: retail, catalogue, library, task-app and league analytics as Spark jobs.

Every job is a plain function that takes DataFrames (or a folder of Parquet
tables) and returns a DataFrame.  Predicates and measures are Spark Column
expressions, so Catalyst sees the whole plan: filters reach the Parquet scan,
unused columns are pruned, and aggregations run map-side before any shuffle.
"""

__all__ = ["session", "sources", "functions", "operators", "plans", "streaming"]
