"""Jobs that read the input tables from a directory, compose the operators and write their results.

A job is called as ``job(spark, data_dir)`` and returns a DataFrame. Jobs that write files also take
``output_dir``, which defaults to a temporary directory that exists for the application's lifetime.
Prediction jobs require ``models_dir``, the output of a training job.
The ``*_sql`` modules provide DuckDB SQL reference implementations for the tests to compare against.
"""
