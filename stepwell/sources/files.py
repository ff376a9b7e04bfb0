"""Lossless read and write options, and directory operations for any file system that Spark supports."""

import re
import uuid
from contextlib import closing
from functools import partial
from urllib.parse import unquote

from py4j.java_gateway import JavaObject, get_java_class
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

# Spark's defaults would trim CSV values, escape quotes with a backslash and truncate JSON timestamps to milliseconds.
_CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
_TIMESTAMP_OPTIONS = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}
WRITE_OPTIONS = {
    "parquet": {},
    "json": _TIMESTAMP_OPTIONS,
    "csv": {**_CSV_OPTIONS, **_TIMESTAMP_OPTIONS},
}

# Fail on a record or header that does not match the declared schema instead of producing nulls.
READ_OPTIONS = {
    "parquet": {},
    "json": {"mode": "FAILFAST"},
    "csv": {
        **_CSV_OPTIONS,
        "multiLine": "true",
        "mode": "FAILFAST",
        "enforceSchema": "false",
    },
}

# Object stores, where writing a file is atomic and a rename is a copy.
OBJECT_STORE_SCHEMES = ("s3", "s3a", "gs")


def read_files(
    spark: SparkSession,
    paths: str | list[str],
    schema: str,
    fmt: str = "parquet",
    **options: str | bool,
) -> DataFrame:
    return spark.read.load(
        paths, format=fmt, schema=schema, **{**READ_OPTIONS[fmt], **options}
    )


def empty_dataframe(spark: SparkSession, schema: str) -> DataFrame:
    """Return an empty DataFrame that the optimizer recognizes as empty."""
    return spark.sql(
        f"SELECT blank.* FROM (SELECT CAST(NULL AS struct<{schema}>) AS blank) LIMIT 0"
    )


def writer(rows: DataFrame, fmt: str = "parquet") -> DataFrameWriter:
    return rows.write.format(fmt).options(**WRITE_OPTIONS[fmt])


def escape_glob_path(url: str) -> str:
    """Decode a file URL and escape its glob characters so that Spark's readers treat it as a literal path."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", unquote(url))


class Folder:
    """A directory accessed through the Hadoop FileSystem API."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.path = path
        self._jvm_class = partial(getattr, spark._jvm)
        self._new_array = spark.sparkContext._gateway.new_array
        self._hadoop_path = self._jvm_class("org.apache.hadoop.fs.Path")
        self._file_util = self._jvm_class("org.apache.hadoop.fs.FileUtil")
        self._path = self._hadoop_path(path)
        self._system = self._path.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )

    def names(self) -> list[str]:
        """List entry names, excluding hidden files such as checksums. A missing directory yields an empty list."""
        if not self._system.exists(self._path):
            return []
        names = (
            path.rpartition("/")[2]
            for path in self._paths(self._system.listStatus(self._path))
        )
        return sorted(name for name in names if not name.startswith("."))

    def files_named(self, pattern: str) -> list[str]:
        """Return the URLs of files, hidden or not, whose name fully matches. The path may also be a file or a glob."""
        statuses = self._system.listStatus(
            self._file_util.stat2Paths(self._system.globStatus(self._path), self._path)
        )
        matching = (
            path
            for path in self._paths(statuses)
            if re.fullmatch(pattern, path.rpartition("/")[2])
        )
        return [
            path.toUri().toString()
            for path in map(self._hadoop_path, matching)
            if self._system.isFile(path)
        ]

    def location(self) -> str:
        """Return the fully qualified path. A catalog would resolve a relative path against its warehouse directory."""
        return self._system.makeQualified(self._path).toString()

    def create(self) -> None:
        self._system.mkdirs(self._path)

    def mark(self, name: str) -> None:
        """Create an empty marker file."""
        self._system.create(self._hadoop_path(self._path, name)).close()

    def copy_in(self, url: str, name: str) -> None:
        """Copy a file into the directory, preserving its modification time."""
        source = self._hadoop_path(unquote(url))
        target = self._hadoop_path(self._path, name)
        source_fs = source.getFileSystem(self._system.getConf())
        self._file_util.copy(
            source_fs, source, self._system, target, False, self._system.getConf()
        )
        self._system.setTimes(
            target, source_fs.getFileStatus(source).getModificationTime(), -1
        )

    def read_text(self, name: str) -> str | None:
        """Return the contents of a small text file, or None if it does not exist."""
        fs = self._without_checksums()
        path = self._hadoop_path(self._path, name)
        if not fs.exists(path):
            return None
        with closing(fs.open(path)) as stream:
            return stream.readAllBytes().decode()

    def replace_text(self, name: str, text: str) -> None:
        """Atomically overwrite a small text file, so that readers never see a partial write.

        The write is atomic on local disks, on `OBJECT_STORE_SCHEMES`, and wherever Hadoop supports rename with
        overwrite, such as HDFS.
        """
        scheme = self._system.getUri().getScheme()
        in_place = scheme in OBJECT_STORE_SCHEMES or not self._system.getConf().get(
            f"fs.AbstractFileSystem.{scheme}.impl"
        )
        write_name = name if in_place else f".{name}-{uuid.uuid4().hex}"
        with closing(
            self._without_checksums().create(self._hadoop_path(self._path, write_name))
        ) as stream:
            stream.write(text.encode())
        if not in_place:
            self._rename_over(write_name, name)

    def _rename_over(self, temp_name: str, name: str) -> None:
        source, target = (
            self._hadoop_path(self._path, file_name) for file_name in (temp_name, name)
        )
        if self._system.getUri().getScheme() != "file":
            rename_enum = self._jvm_class("org.apache.hadoop.fs.Options$Rename")
            options = self._new_array(rename_enum, 1)
            options[0] = rename_enum.OVERWRITE
            file_context_cls = self._jvm_class("org.apache.hadoop.fs.FileContext")
            file_context_cls.getFileContext(
                self._system.getUri(), self._system.getConf()
            ).rename(source, target, options)
        elif not self._without_checksums().rename(source, target):
            raise OSError(f"Could not replace {self.path}/{name}")

    def _without_checksums(self) -> JavaObject:
        """Return the raw file system. Local checksums are sidecar files and cannot be updated atomically with data."""
        checksum_fs_cls = get_java_class(
            self._jvm_class("org.apache.hadoop.fs.ChecksumFileSystem")
        )
        return (
            self._system.getRawFileSystem()
            if checksum_fs_cls.isInstance(self._system)
            else self._system
        )

    def _paths(self, statuses: JavaObject) -> list[str]:
        """Fetch the paths from the JVM as one string, since a Py4J call per entry would slow a long-running stream."""
        paths = self._jvm_class("scala.collection.mutable.ArraySeq").make(
            self._file_util.stat2Paths(statuses)
        )
        return [path for path in paths.mkString("\0").split("\0") if path]
