"""Table-level jobs: each reads the source tables of a folder and returns a DataFrame.

Every job takes ``(spark, root)`` where ``root`` is the folder holding the
``<table>.parquet`` files, builds one logical plan and leaves execution to the
caller. Jobs that persist data write below the session's shared folder.
"""
