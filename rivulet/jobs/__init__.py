"""Ready-to-run jobs over a folder of the event tables.

Each job is a function ``(spark, folder) -> DataFrame`` that reads the
tables it needs from ``folder`` and returns its result. Jobs that write
(files, streams) put their output below the session's shared folder
(``spark.checkpoint.dir``) and return what they wrote.
"""
