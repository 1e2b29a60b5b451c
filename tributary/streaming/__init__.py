"""Structured Streaming helpers: run streams to completion, track them, write snapshots."""

from tributary.streaming.run import FEW_KEYS_STATE_PARTITIONS, StreamRunner, snapshot_writer

__all__ = ["FEW_KEYS_STATE_PARTITIONS", "StreamRunner", "snapshot_writer"]
