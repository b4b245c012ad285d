"""Structured Streaming jobs that update warehouse tables with exactly-once semantics.

Input can arrive days late and must still be processed, so a watermark could never evict state. State is therefore
kept in partitioned tables instead of the state store, and uses no executor memory. Partial sums and maxima are
appended per micro-batch and merged on read. Other state is read and rewritten only for the date and
site bucket partitions that a batch affects.
"""
