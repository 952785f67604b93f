"""Streaming jobs that update tables incrementally as raw files arrive.

Each job processes the files that have arrived since its last run and then stops, unless
``poll_every`` (such as '5 minutes') keeps it running. Late records are always processed, so there
is no watermark. A restarted job resumes from its checkpoint in the warehouse.
"""
