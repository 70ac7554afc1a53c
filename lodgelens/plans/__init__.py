"""Runnable jobs. Each takes ``(spark, data_dir)``, reads the tables it needs from
the data folder and returns a lazy DataFrame (jobs that must persist something,
such as the curated table or a model, write it first and return a read of it)."""
