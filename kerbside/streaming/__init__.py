"""Streaming jobs that update tables incrementally as raw files arrive.

Once all input is processed, each job's table matches the batch result, regardless of arrival order or micro-batch
boundaries. Late rows are never dropped, so there are no watermarks: any state that late data could affect is
stored in date-partitioned tables, and each micro-batch reads only the affected partitions.
"""
