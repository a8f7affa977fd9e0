"""Jobs and analyses.  Each job is a function of DataFrames (plus parameters);
``*_job(spark, source_dir)`` wrappers read the raw tables and write results."""
