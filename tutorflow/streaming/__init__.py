"""Structured Streaming jobs over landing folders of Parquet files.

Each job has a ``start_*`` function that starts the query (reading a
landing folder with a declared schema, checkpointing to a given
folder) and a ``read_*`` function that reads its output table.  A
stopped query restarted on the same checkpoint resumes where it left.

Watermark delays are explicit parameters: they bound how late (or how
far ahead of the server clock) an event may be and still be counted,
and with it how much state the query keeps.
"""
