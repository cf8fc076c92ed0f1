"""End-to-end jobs over a data directory, one function each: ``job(spark, data_dir, **settings) -> DataFrame``.

A job reads its input tables, calls the library, writes any outputs and returns its result.
Jobs that write accept ``output_dir``, which defaults to a new directory under ``spark.checkpoint.dir``.
A streaming job processes all available messages, and resumes when rerun with the same ``output_dir``.

Each module has a companion ``<module>_sql`` with equivalent DuckDB SQL, used as a reference in tests.
"""
