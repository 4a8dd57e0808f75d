"""Structured Streaming jobs over the raw feeds.

Sources are file streams over a feed folder (``pathGlobFilter`` selects
the feed's files).  Jobs either append to an exactly-once parquet file
sink, or merge each micro-batch into versioned stored tables through
``foreachBatch`` (see :mod:`userlens.streaming.batches`); both record
progress in a checkpoint folder, so a stopped job resumes where it left
off without losing or re-applying data.
"""
