"""End-to-end jobs over recorded feeds, one function per job.

Every job takes ``(spark, folder)``, where ``folder`` holds the recorded
tables as ``<name>.parquet``, and returns a DataFrame.  Streaming jobs run
their queries to completion in a fresh work folder and return what reached
their sinks.
"""
