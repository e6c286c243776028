"""Built-in jobs over a directory of contest tables. Each takes ``(spark, data_dir)`` and returns a DataFrame.

Jobs that fit or persist an artifact also accept an output ``folder``, which the fitted class's ``load``
method can read back. If it is omitted, the job creates a new shared folder and logs its path.

A ``<JOB>_SQL`` constant next to a job holds the equivalent DuckDB query; the tests compare their results.
"""
