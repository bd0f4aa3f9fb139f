"""Column helpers shared by every report. All are built-in Spark expressions (no Python UDF)."""
