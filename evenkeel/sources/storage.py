"""Directory listing and small-file I/O on any file system that Spark can access."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from contextlib import closing

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession


class Storage:
    """Wrapper around the Hadoop ``FileSystem`` for ``path``."""

    def __init__(self, spark: SparkSession, path: str):
        self._hadoop = spark._jvm.org.apache.hadoop.fs
        self._settings = spark._jsc.hadoopConfiguration()
        self._path = self._hadoop.Path
        self._files = self._path(path).getFileSystem(self._settings)

    def exists(self, path: str) -> bool:
        return self._files.exists(self._path(path))

    def qualified(self, path: str) -> str:
        """Return the fully qualified path: absolute and including the file system scheme."""
        return self._files.makeQualified(self._path(path)).toString()

    def real_url(self, path: str) -> str:
        """Resolve an existing path through any mount tables to a URL that other libraries can open."""
        return self._files.resolvePath(self._path(path)).toUri().toASCIIString()

    def expression_for(self, pattern: str) -> str | None:
        """Convert the glob for one path component to a regex, or return None if it has unclosed brackets or braces."""
        try:
            return self._hadoop.GlobPattern.compile(pattern).pattern()
        except Py4JJavaError:
            return None

    def names(self, folder: str) -> list[str]:
        """List the names of a directory's immediate children. A missing directory is treated as empty."""
        statuses = (
            self._files.listStatus(self._path(folder)) if self.exists(folder) else []
        )
        return [status.getPath().getName() for status in statuses]

    def file_sizes(self, pattern: str, recursive: bool) -> Iterator[tuple[str, int]]:
        """Yield (path, size in bytes) for files matching a glob or in a matching directory, including hidden files."""

        def walk(statuses: Iterable, descend: bool) -> Iterator[tuple[str, int]]:
            for status in statuses:
                if status.isFile():
                    yield status.getPath().toString(), status.getLen()
                elif descend:
                    yield from walk(self._files.listStatus(status.getPath()), recursive)

        return walk(self._files.globStatus(self._path(pattern)) or [], descend=True)

    def size(self, folder: str) -> int:
        """Return the total size in bytes of all files under a directory."""
        return self._files.getContentSummary(self._path(folder)).getLength()

    def make_folder(self, path: str) -> None:
        self._files.mkdirs(self._path(path))

    def write_text(self, path: str, text: str = "") -> None:
        with closing(self._files.create(self._path(path))) as stream:
            stream.write(text.encode())

    def read_text(self, path: str) -> str:
        with closing(self._files.open(self._path(path))) as stream:
            return stream.readAllBytes().decode()

    def copy(self, path: str, target: str) -> None:
        """Copy a file. The target may be on another file system."""
        target_fs = self._path(target).getFileSystem(self._settings)
        self._hadoop.FileUtil.copy(
            self._files,
            self._path(path),
            target_fs,
            self._path(target),
            False,
            self._settings,
        )

    def join(self, target: str, header: bytes, part_paths: Iterable[str]) -> None:
        """Concatenate ``header`` and the part files into a new file. The parts may be on another file system."""
        with closing(self._files.create(self._path(target), False)) as out_stream:
            out_stream.write(header)
            for part_path in map(self._path, part_paths):
                with closing(
                    part_path.getFileSystem(self._settings).open(part_path)
                ) as in_stream:
                    in_stream.transferTo(out_stream)
