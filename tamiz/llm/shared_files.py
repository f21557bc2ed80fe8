"""Reading and writing single files in the shared folder from Python tasks.

Paths are those Spark uses: plain paths or URIs of any store that pyarrow
knows (file, hdfs, s3, gs). Tasks write under names of their own, so a task
that runs twice never touches the files of its other run; the table of files
that Spark commits lists only those of the run that counted.
"""

from __future__ import annotations

import posixpath
import re

from pyarrow import NativeFile
from pyarrow.fs import FileSystem


def _locate(path: str) -> tuple[FileSystem, str]:
    # Java writes local URIs with one slash.
    return FileSystem.from_uri(re.sub(r"^file:/+", "file:///", path))


def create(path: str) -> NativeFile:
    """Open a new file for writing, with its folder."""
    store, place = _locate(path)
    store.create_dir(posixpath.dirname(place), recursive=True)
    return store.open_output_stream(place, compression=None)


def open_at(path: str) -> NativeFile:
    """Open a file for reads at any position."""
    store, place = _locate(path)
    return store.open_input_file(place)
