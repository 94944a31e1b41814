"""Inputs: Parquet tables, text files, Kafka records and generated sequences."""

from tideline.sources.files import read_text, stream_text
from tideline.sources.generators import from_elements, rate_stream, sequence
from tideline.sources.tables import SCHEMAS, read_table, stream_table, table_path

__all__ = [
    "read_text",
    "stream_text",
    "from_elements",
    "rate_stream",
    "sequence",
    "SCHEMAS",
    "read_table",
    "stream_table",
    "table_path",
]
