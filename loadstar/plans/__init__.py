"""Named jobs, each a function of ``(spark, data_dir)`` over the tables in a data folder."""
