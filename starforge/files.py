"""Folder operations on any Hadoop-compatible file system.

Output is published by renaming a fully written folder, which is atomic on HDFS, on local disks and
on object stores with a hierarchical namespace. Replaced content is archived, never deleted. One
writer per folder is assumed.
"""

import contextlib
import logging
import posixpath
import uuid
from collections.abc import Callable, Iterator
from datetime import datetime, timezone

from pyspark import SparkContext

logger = logging.getLogger(__name__)

Writer = Callable[[str], None]


def _get_fs_and_path(path: str):
    sc = SparkContext.getOrCreate()
    hadoop_path = getattr(sc._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(sc._jsc.hadoopConfiguration()), hadoop_path


def exists(path: str) -> bool:
    """Return whether a file or folder exists at ``path``."""
    fs, hadoop_path = _get_fs_and_path(path)
    return fs.exists(hadoop_path)


def qualify_path(path: str) -> str:
    """Return the fully qualified form of ``path``, including its scheme."""
    fs, hadoop_path = _get_fs_and_path(path)
    return fs.makeQualified(hadoop_path).toString()


def size(path: str) -> int:
    """Return the size in bytes of a file, or of all files under a folder."""
    fs, hadoop_path = _get_fs_and_path(path)
    return fs.getContentSummary(hadoop_path).getLength()


def is_file(path: str) -> bool:
    """Return whether ``path`` is a regular file."""
    fs, hadoop_path = _get_fs_and_path(path)
    return fs.isFile(hadoop_path)


def list_visible_names(folder: str) -> list[str]:
    """Return the sorted names in a folder, excluding those that Spark treats as hidden."""
    fs, hadoop_path = _get_fs_and_path(folder)
    names = (status.getPath().getName() for status in fs.listStatus(hadoop_path))
    return sorted(name for name in names if not name.startswith(("_", ".")))


def make_folder(path: str) -> None:
    """Create a folder and its parents if they do not exist."""
    fs, hadoop_path = _get_fs_and_path(path)
    fs.mkdirs(hadoop_path)


def create_temp_folder(parent: str, prefix: str) -> str:
    """Create a uniquely named folder that is deleted when the application exits."""
    path = f"{parent}/{prefix}-{uuid.uuid4().hex}"
    fs, hadoop_path = _get_fs_and_path(path)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    return path


@contextlib.contextmanager
def temporary_folder(parent: str) -> Iterator[str]:
    """Create a uniquely named folder that is deleted when the context exits."""
    path = f"{parent}/temporary-{uuid.uuid4().hex}"
    fs, hadoop_path = _get_fs_and_path(path)
    fs.mkdirs(hadoop_path)
    try:
        yield path
    finally:
        fs.delete(hadoop_path, True)


def move(source: str, target: str) -> None:
    """Rename ``source`` to ``target``, which must not already exist."""
    fs, target_path = _get_fs_and_path(target)
    if fs.exists(target_path):
        raise FileExistsError(target)
    if not fs.rename(_get_fs_and_path(source)[1], target_path):
        raise OSError(f"could not rename {source} to {target}")


def generate_unique_name() -> str:
    """Generate a unique folder name that sorts chronologically."""
    return f"{datetime.now(timezone.utc):%Y%m%dT%H%M%S%f}-{uuid.uuid4().hex[:8]}"


def get_versions_folder(path: str) -> str:
    """Return the hidden sibling of ``path`` that holds its staged and archived versions."""
    parent, name = posixpath.split(path.rstrip("/"))
    return posixpath.join(parent, f"_{name}.versions")


def archive_path(path: str) -> None:
    """Move ``path``, if it exists, into its versions folder."""
    if exists(path):
        make_folder(get_versions_folder(path))
        move(path, f"{get_versions_folder(path)}/replaced-{generate_unique_name()}")


def replace_folder(path: str, writer: Writer) -> None:
    """Replace any content at ``path`` with the output of ``writer``.

    ``writer`` receives a staging path, so it may read the content being replaced. A failure before
    it returns leaves ``path`` unchanged. After a later one, `finish_replacement` completes the swap.
    """
    finish_replacement(path)
    staging_path = f"{get_versions_folder(path)}/draft-{generate_unique_name()}"
    writer(staging_path)
    move(staging_path, f"{get_versions_folder(path)}/next")
    finish_replacement(path)


def finish_replacement(path: str) -> None:
    """Publish the pending, fully written version of ``path``, if there is one."""
    pending_path = f"{get_versions_folder(path)}/next"
    if exists(pending_path):
        archive_path(path)
        move(pending_path, path)
        logger.info("published %s", path)
