"""Jobs over the shop's raw feeds. Each ``*_job(spark, base_dir)`` reads the input
tables under ``base_dir`` and returns its result; the functions they call take and
return DataFrames, so they can be reused on other inputs."""
