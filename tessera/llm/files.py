"""Binary files that tasks write to and read from the shared storage."""

from __future__ import annotations

import uuid
from typing import BinaryIO

from pyarrow import fs


def create_file(folder: str, name: str) -> tuple[str, BinaryIO]:
    """A new file in ``folder`` and its path.  The name carries a random part,
    so that a repeated task attempt never touches another attempt's file."""
    path = f"{folder.rstrip('/')}/{name}-{uuid.uuid4().hex[:12]}"
    store, place = fs.FileSystem.from_uri(path)
    store.create_dir(place.rpartition("/")[0], recursive=True)
    return path, store.open_output_stream(place)


def open_file(path: str) -> BinaryIO:
    """A file opened for reading at any position."""
    store, place = fs.FileSystem.from_uri(path)
    return store.open_input_file(place)
