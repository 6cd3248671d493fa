"""File operations that Spark's readers and writers do not provide, for any Hadoop file system."""

import json
import re
import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager
from itertools import islice
from typing import Any

from pyspark.sql import SparkSession


def literal_pattern(path: str) -> str:
    """Escape glob characters so that Spark's readers treat the path literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", str(path))


class Folder:
    """A directory on a Hadoop file system. File names are resolved relative to it."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.path = str(path).rstrip("/")
        self._jvm = spark._jvm
        self._conf = spark._jsparkSession.sessionState().newHadoopConf()
        self._hadoop_path = self._java("org.apache.hadoop.fs.Path")
        self._fs = self._hadoop_path(self.path).getFileSystem(self._conf)
        self._is_local = self._fs.getUri().getScheme() == "file"
        if self._is_local:
            # Use the raw file system to avoid writing a checksum file next to each output file.
            self._fs = self._fs.getRawFileSystem()

    def child(self, name: str) -> str:
        """Return the full path of `name`."""
        return f"{self.path}/{name}"

    def pattern(self, name: str) -> str:
        """Return a reader path for `name`, which may be a glob. The directory path is escaped."""
        return f"{literal_pattern(self.path)}/{name}"

    def exists(self, name: str) -> bool:
        """Return whether the file or directory exists."""
        return self._fs.exists(self._resolve(name))

    def find(self, pattern: str) -> list[str]:
        """Return the sorted relative paths that match a glob pattern."""
        depth = pattern.count("/") + 1
        statuses = self._fs.globStatus(self._hadoop_path(self.pattern(pattern))) or []
        paths = (status.getPath().toString() for status in statuses)
        return sorted("/".join(path.split("/")[-depth:]) for path in paths)

    def move(self, source: str, target: str) -> None:
        """Rename a file atomically, so readers see either the old or the new content."""
        source_path = self._resolve(source)
        target_path = self._resolve(target)
        if not self._is_local and self._fs.exists(target_path):
            self._rename_over(source_path, target_path)
        elif not self._fs.rename(source_path, target_path):
            raise OSError(
                f"could not move {self.child(source)} to {self.child(target)}"
            )

    @contextmanager
    def staging(self) -> Iterator[str]:
        """Yield a unique name for a hidden staging directory, which is deleted on context exit."""
        name = f"_staging-{uuid.uuid4().hex}"
        try:
            yield name
        finally:
            self._fs.delete(self._resolve(name), True)

    def scratch(self) -> str:
        """Create a subdirectory that is deleted on application exit, and return its name."""
        name = f"stage-{uuid.uuid4().hex}"
        self._fs.mkdirs(self._resolve(name))
        self._fs.deleteOnExit(self._resolve(name))
        return name

    def first_lines(self, name: str, max_lines: int) -> list[str]:
        """Read up to `max_lines` lines from the start of a UTF-8 file."""
        stream = self._fs.open(self._resolve(name))
        stream_reader = self._java("java.io.InputStreamReader")(stream, "UTF-8")
        with closing(self._java("java.io.BufferedReader")(stream_reader)) as reader:
            return list(islice(iter(reader.readLine, None), max_lines))

    def read_json(self, name: str) -> Any:
        """Read a single-line JSON file written by `write_json`."""
        return json.loads(self.first_lines(name, 1)[0])

    def write_json(self, name: str, content: Any) -> None:
        """Write a small JSON document atomically."""
        self.write_line(name, json.dumps(content))

    def write_line(self, name: str, line: str) -> None:
        """Write a single-line file atomically."""
        temp_name = f"_draft-{uuid.uuid4().hex}"
        with closing(self._fs.create(self._resolve(temp_name), False)) as stream:
            stream.write(line.encode() + b"\n")
        self.move(temp_name, name)

    def _rename_over(self, source, target) -> None:
        """Rename with overwrite, which requires `FileContext` on non-local file systems."""
        rename_enum = self._java("org.apache.hadoop.fs.Options$Rename")
        options = self._java("java.lang.reflect.Array").newInstance(
            rename_enum._java_lang_class, 1
        )
        options[0] = rename_enum.OVERWRITE
        context = self._java("org.apache.hadoop.fs.FileContext")
        context.getFileContext(self._fs.getUri(), self._conf).rename(
            source, target, options
        )

    def _resolve(self, name: str):
        return self._hadoop_path(self.child(name))

    def _java(self, class_name: str):
        return getattr(self._jvm, class_name)
