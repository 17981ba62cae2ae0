"""Jobs: each reads a folder of tables, runs operators and writes any state.

Every job is a function of ``(spark, tables)`` where ``tables`` is a folder holding
one ``<name>.parquet`` per table; its keyword arguments are the job's parameters.
Jobs that write state (log appends, acks, offsets, exported folders) write under a
fresh folder below the session's ``spark.checkpoint.dir``.
"""
