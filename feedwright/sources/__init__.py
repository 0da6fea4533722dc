"""Readers of topics, CSV folders and text-file folders."""

from feedwright.sources.files import (
    folder_names,
    land_lines,
    move_folder,
    path_exists,
    read_back,
    read_csv_stream,
    read_csv_table,
    read_lines_stream,
)
from feedwright.sources.topics import (
    Topic,
    create_topic,
    mirror,
    publish,
    read_topic,
    read_topic_table,
    recorded_topic,
)

__all__ = [
    "Topic",
    "create_topic",
    "folder_names",
    "land_lines",
    "mirror",
    "move_folder",
    "path_exists",
    "read_back",
    "publish",
    "read_csv_stream",
    "read_csv_table",
    "read_lines_stream",
    "read_topic",
    "read_topic_table",
    "recorded_topic",
]
