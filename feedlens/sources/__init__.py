"""Readers for the event logs and the experiment catalogue, and the engine's table sinks."""

from feedlens.sources.tables import (
    EventTables,
    load_tables,
    read_experiment_arms,
    read_feed_actions,
    read_message_actions,
)
from feedlens.sources.sinks import (
    ensure_table,
    export_csv,
    overwrite_partitions,
    read_table,
)

__all__ = [
    "EventTables",
    "load_tables",
    "read_experiment_arms",
    "read_feed_actions",
    "read_message_actions",
    "ensure_table",
    "export_csv",
    "overwrite_partitions",
    "read_table",
]
