"""Binary files in the session's shared folder, written and read inside tasks."""

from __future__ import annotations

from pyarrow import fs


def open_output(path: str):
    """Stream to a new file; `path` is a URI of any file system that pyarrow knows, or an absolute path."""
    system, name = fs.FileSystem.from_uri(path)
    system.create_dir(name.rpartition("/")[0], recursive=True)
    return system.open_output_stream(name, compression=None)


def open_input(path: str):
    system, name = fs.FileSystem.from_uri(path)
    return system.open_input_file(name)
