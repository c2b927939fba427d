"""Ready-made jobs over a folder of input tables.

Each job is a function ``(spark, folder, **params) -> DataFrame`` that reads
the tables it needs from ``folder`` (one ``<table>.parquet`` each) and
returns its result.  Where a result can be stated in SQL, the module keeps
that statement beside the job as a ``*_SQL`` constant; it is written for an
independent engine and used by the tests to check the Spark job.
"""
