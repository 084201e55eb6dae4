"""Opening files of a shared folder from the tasks that write and read them."""

from __future__ import annotations

import re

from pyarrow import fs


def open_folder(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of a path or URI (local, hdfs://, s3://, gs://), and the path within it."""
    path = re.sub(r"^file:/+", "file:///", path)
    path = re.sub(r"^s3[an]://", "s3://", path)
    return fs.FileSystem.from_uri(path)
