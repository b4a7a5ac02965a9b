"""Tables maintained incrementally by merging batches of raw rows, without a full rebuild.

Batches may arrive out of order, and any batch can safely be retried after a failure.
"""
