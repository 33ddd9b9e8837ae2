"""Jobs over the survey tables. Each public job takes ``(spark, data_dir)`` and returns a DataFrame."""
