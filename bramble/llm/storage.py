"""Binary files in a folder that all executors share, written and read from within tasks."""

from __future__ import annotations

import uuid

from pyarrow import fs


def locate(uri: str) -> tuple[fs.FileSystem, str]:
    """The file system and plain path of a location; a path without a scheme is local."""
    if uri.startswith("file:"):
        uri = uri.removeprefix("file:").replace("//", "", 1) if uri.startswith("file://") else uri.removeprefix("file:")
    return (fs.LocalFileSystem(), uri) if uri.startswith("/") else fs.FileSystem.from_uri(uri)


def write_file(folder: str, name: str, parts: list[bytes]) -> None:
    """Write under a name of its own, then rename: a repeated or lost task leaves no half file."""
    system, path = locate(folder)
    system.create_dir(path, recursive=True)
    unfinished = f"{path}/_{name}.{uuid.uuid4().hex}"
    with system.open_output_stream(unfinished) as out:
        for part in parts:
            out.write(part)
    system.move(unfinished, f"{path}/{name}")


def open_file(folder: str, name: str):
    """A readable, seekable file."""
    system, path = locate(folder)
    return system.open_input_file(f"{path}/{name}")
