"""End-to-end jobs.

``jobs`` holds one function per job with the signature
``(spark, tables_dir) -> DataFrame``: it reads the Parquet tables in
``tables_dir``, runs the job, writes the tables the job is responsible for
under the session's shared work folder, and returns the job's result.
``evaluation`` and ``maintenance`` hold the reusable multi-step flows.
"""
