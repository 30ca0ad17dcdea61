"""Streaming jobs.

Each job takes input streams (see ``sources.inbox.read_inbox``) and an ``output`` directory, processes the data that
has arrived since its last run, and returns its output table. Progress is checkpointed in ``<output>/checkpoints``,
so a job can be stopped at any time and restarted without losing or duplicating rows.

Duplicates and late data can arrive after any delay, so no job sets a watermark. Deduplication state is stored on
disk in RocksDB and partitioned across the cluster by ID.
"""
