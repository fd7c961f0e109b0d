"""Batch jobs over stored messages.

Jobs with an output directory write a ``VersionedTable`` and return the written rows, so a rerun
replaces the entire output. Quarantined messages are part of the same write, in a separate
``status`` partition.
"""
