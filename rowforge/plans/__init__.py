"""Ready-made jobs.  Each takes a session and the folder holding the input
Parquet tables and returns a lazy DataFrame with a fixed schema."""
