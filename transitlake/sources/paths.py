"""Arrow file systems for the paths that Spark lists."""

from __future__ import annotations

from urllib.parse import quote


def filesystem(path: str):
    """The Arrow file system and inner path of a local path or one with a scheme.

    Spark lists names as they are, so a blank or another sign that a URI cannot
    hold is encoded first."""
    from pyarrow import fs
    return fs.FileSystem.from_uri(quote(path, safe="/:@") if ":/" in path else path)
