"""End-to-end batch jobs. Pipeline steps take DataFrames, tables and times as arguments; each module also
has ``job(spark, folder)`` forms that read their input tables from a folder."""
