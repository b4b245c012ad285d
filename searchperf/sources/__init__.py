"""Data sources and sinks: the remote API, the landing directory, snapshots and the warehouse."""
