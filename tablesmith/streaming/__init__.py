"""Incremental jobs on Structured Streaming.

Each job keeps its progress in a checkpoint folder and writes every
micro-batch to its own ``batch_id=<n>`` folder, replacing it if the batch is
replayed after a failure.  A restart therefore neither loses nor repeats
rows, and the result table is the union of the committed batch folders.
"""
