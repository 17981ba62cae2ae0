"""Inputs and state: source tables, topic records, and the capture state store."""

from tidelog.sources.state import CaptureState, work_dir
from tidelog.sources.tables import TableFolder, read_jdbc_table, read_table, stream_table, stream_topic

__all__ = ["CaptureState", "TableFolder", "read_jdbc_table", "read_table", "stream_table", "stream_topic",
           "work_dir"]
