"""Named jobs.  Each takes ``(spark, data_dir)``, reads the raw tables found in
``data_dir`` and returns a DataFrame; jobs that store tables write them under the
session's shared storage folder (``spark.checkpoint.dir``)."""
