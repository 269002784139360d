"""The posting pipeline: staging, history, star schema and analyses.

Each module holds the DataFrame functions and, for every job a user runs,
a ``run_*`` function of ``(spark, data_dir)`` that reads the data set's
tables and returns the job's result."""
