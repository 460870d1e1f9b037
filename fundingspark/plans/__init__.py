"""End-to-end jobs: read a data folder, run an analysis, return a DataFrame.

Each job takes ``(spark, data_dir)`` where ``data_dir`` holds the landed
tables, plus keyword parameters with the desk's defaults.  Time-dependent
analyses evaluate at ``as_of``; when it is not given they evaluate at the
end of the stored history, so a replayed history gives the same answer as it
did live.
"""
