"""Files that tasks write beside Spark's own tables, in any store that pyarrow reaches.

Every attempt of a task writes files of its own name.  Only those named in a table that Spark
has committed count, so a lost executor or a repeated task does no harm.
"""

from __future__ import annotations

import uuid

import pyarrow.fs as fs


def opened(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of ``path`` and the path inside it."""
    return fs.FileSystem.from_uri(path if "://" in path or path.startswith("file:") else f"file://{path}")


def new_file(folder: str, kind: str) -> str:
    """A new name in ``folder``, which is made if need be."""
    system, inside = opened(folder)
    system.create_dir(inside, recursive=True)
    return f"{folder}/{uuid.uuid4().hex}.{kind}"
