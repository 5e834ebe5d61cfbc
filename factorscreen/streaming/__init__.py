"""Structured Streaming variants of the daily jobs.

Each stream is a file source read with ``trigger(availableNow=True)`` and a
``foreachBatch`` sink that writes through the table store.  A batch commits
its rows under its own scope (batch id or dates), so a batch replayed after
a failure replaces its earlier attempt instead of adding to it, and the
stream's checkpoint on the shared folder makes a restarted stream resume
after the last committed batch.
"""
