"""Structured Streaming jobs.

Every job writes through ``foreachBatch`` into an :class:`EpochStore`: the
output of micro-batch ``e`` goes to its own folder, replacing whatever a
failed attempt of the same epoch left behind, and a commit marker is
written last. State is read from the newest committed epoch below the
current one, so a replayed or restarted epoch is applied exactly once.
"""
