"""Tables maintained incrementally from streams of readings.

These jobs use no watermark: late readings must never be dropped, and one faulty device clock would
advance a watermark by years. Without a watermark, Spark's state store could never evict state.
State is therefore kept in the tables themselves, partitioned by day: each micro-batch is reduced
to partial aggregates and merged exactly once into the affected rows.
"""
