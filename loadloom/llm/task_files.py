"""Task-side I/O for multi-member gzip files, with byte-range reads on any PyArrow file system."""

from __future__ import annotations

import posixpath
import re
import uuid
import zlib
from contextlib import AbstractContextManager

from pyarrow import fs

_GZIP_WBITS = 16 + zlib.MAX_WBITS


class GzipMemberWriter(AbstractContextManager):
    """Appends independently readable gzip members to a new file.

    Each attempt writes to a unique temporary name and renames the file on success, so a failed or
    retried task never modifies a file that a committed table references.
    """

    def __init__(self, folder: str, suffix: str, level: int = 3):
        self._files, self._folder = _resolve_filesystem(folder)
        self._level = level
        self.name = f"{uuid.uuid4().hex}{suffix}"
        self.size = 0
        self._path = posixpath.join(self._folder, self.name)
        self._files.create_dir(self._folder)
        self._stream = self._files.open_output_stream(
            f"{self._path}.open", None, 1 << 20
        )

    def append(self, content: bytes) -> tuple[int, int]:
        """Append ``content`` as a gzip member and return its offset and compressed length."""
        offset = self.size
        self.size += self._stream.write(
            zlib.compress(content, self._level, _GZIP_WBITS)
        )
        return offset, self.size - offset

    def __exit__(self, exc_type, *_):
        self._stream.close()
        if exc_type is None:
            self._files.move(f"{self._path}.open", self._path)


class GzipMemberReader(AbstractContextManager):
    """Reads individual gzip members from files in a folder, keeping the last-used file open."""

    def __init__(self, folder: str):
        self._files, self._folder = _resolve_filesystem(folder)
        self._name, self._file = None, None

    def read(self, file_name: str, offset: int, length: int) -> bytes:
        """Read and decompress the gzip member at the given byte range."""
        if file_name != self._name:
            self.__exit__()
            self._name = file_name
            self._file = self._files.open_input_file(
                posixpath.join(self._folder, file_name)
            )
        return zlib.decompress(self._file.read_at(length, offset), _GZIP_WBITS)

    def __exit__(self, *_):
        if self._file is not None:
            self._file.close()


def _resolve_filesystem(folder: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Hadoop-style URI to a PyArrow file system and path."""
    return fs.FileSystem.from_uri(
        re.sub("^s3[an]:", "s3:", re.sub("^file:/+", "/", folder))
    )
