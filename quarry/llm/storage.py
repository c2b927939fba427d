"""Files in the shared folder, from the driver or from a task."""

from __future__ import annotations

from urllib.parse import unquote, urlparse

from pyarrow import fs


def open_folder(uri: str) -> tuple[fs.FileSystem, str]:
    """The file system of ``uri`` and the path in it, for local paths and URIs."""
    parts = urlparse(uri)
    if parts.scheme in ("", "file"):
        return fs.LocalFileSystem(), unquote(parts.path)
    return fs.FileSystem.from_uri(uri)
