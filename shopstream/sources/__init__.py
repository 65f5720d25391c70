"""Readers for the topic and for stored tables."""

from shopstream.sources.topic import (
    kafka_topic, messages_from_records, read_topic_table, topic_file_stream,
    topic_stream)
from shopstream.sources.tables import read_table

__all__ = [
    "kafka_topic", "messages_from_records", "read_topic_table",
    "topic_file_stream", "topic_stream", "read_table",
]
