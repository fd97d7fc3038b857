"""rowforge: DataFrame jobs for ratings, text, graphs, weather, spend, logs and models.

Every public function takes Spark DataFrames (or a session and a folder of
Parquet tables) and returns a lazy DataFrame, a Column or a fitted MLlib
model.  Nothing is collected to the driver except loop-control scalars.
"""

__all__ = ["sources", "functions", "operators", "plans", "streaming"]
