"""Streaming jobs that incrementally update result tables as files arrive.

Late data must always be counted, which rules out watermarks, and without them Spark's state store
would grow without bound. The jobs therefore keep their state in date-partitioned tables, and each
micro-batch reads and writes only the affected partitions. Every step is idempotent, so a batch can
be safely replayed after a restart.
"""
