"""Hadoop FileSystem helpers for small control files such as markers, manifests and headers."""

import re
import uuid
from collections.abc import Iterator, Sequence
from contextlib import closing, contextmanager
from urllib.parse import unquote

from py4j.java_gateway import JavaObject
from pyspark import SparkContext
from pyspark.sql import SparkSession

from aeromart.errors import ConfigurationError

# Matches data files, committer markers and staging folders, and partition folders.
_SPARK_OUTPUT = re.compile(r"part-.+|_.+|\.spark-staging-.+|\w+=.*")


def join_path(folder: str, *names: str) -> str:
    """Append path components to a local path or URI."""
    return "/".join([str(folder).rstrip("/"), *names])


def exact_path(uri: str) -> str:
    """Decode a scanned file's URI and escape glob characters so Spark reads only that file."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", unquote(uri))


def exists(spark: SparkSession, path: str) -> bool:
    file_system, hadoop_path = _get_filesystem_and_path(spark, path)
    return file_system.exists(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including the file system scheme."""
    file_system, hadoop_path = _get_filesystem_and_path(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in a folder, or an empty list if it does not exist."""
    file_system, hadoop_path = _get_filesystem_and_path(spark, folder)
    entries = (
        file_system.listStatus(hadoop_path) if file_system.exists(hadoop_path) else []
    )
    if not len(entries):
        return []
    # A table may have a million files, so fetch their paths from the JVM as a single string.
    paths = spark._jvm.org.apache.hadoop.fs.FileUtil.stat2Paths(entries)
    listing = "," + spark._jvm.org.apache.commons.lang3.ArrayUtils.toString(paths)[1:-1]
    return sorted(
        listing.split("," + join_path(paths[0].getParent().toString(), ""))[1:]
    )


def signature(spark: SparkSession, paths: Sequence[str]) -> dict[str, int]:
    """Fingerprint files by path, size and modification time, without opening them."""
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", True)
    files_df = reader.load(list(paths))
    digest = "bit_xor(xxhash64(path, length, modificationTime)) AS digest"
    return (
        files_df.selectExpr("count(*) AS files", "sum(length) AS bytes", digest)
        .first()
        .asDict()
    )


def check_safe_to_overwrite(spark: SparkSession, folder: str) -> None:
    """Raise ``ConfigurationError`` if any entry in the folder does not look like Spark output."""
    for name in list_names(spark, folder):
        if not _SPARK_OUTPUT.fullmatch(name):
            raise ConfigurationError(
                f"Not replacing {folder}: no job wrote {name} there."
            )


@contextmanager
def open_lines(spark: SparkSession, path: str) -> Iterator[Iterator[str]]:
    """Read a UTF-8 file line by line, inferring any compression codec from its extension."""
    jvm = spark._jvm
    file_system, hadoop_path = _get_filesystem_and_path(spark, path)
    codecs = jvm.org.apache.hadoop.io.compress.CompressionCodecFactory(
        file_system.getConf()
    )
    codec = codecs.getCodec(hadoop_path)
    stream = file_system.open(hadoop_path)
    stream_reader = jvm.java.io.InputStreamReader(
        stream if codec is None else codec.createInputStream(stream), "UTF-8"
    )
    with closing(jvm.java.io.BufferedReader(stream_reader)) as reader:
        yield iter(reader.readLine, None)


def read_text(spark: SparkSession, path: str) -> str:
    with open_lines(spark, path) as lines:
        return "\n".join(lines)


def create_text(spark: SparkSession, path: str, text: str) -> None:
    """Create a text file atomically. An existing file is never overwritten."""
    file_system, hadoop_path = _get_filesystem_and_path(spark, path)
    _, temp_path = _get_filesystem_and_path(
        spark, join_path(hadoop_path.getParent().toString(), f"_{uuid.uuid4().hex}")
    )
    with closing(file_system.create(temp_path)) as stream:
        stream.write(text.encode())
    if file_system.exists(hadoop_path) or not file_system.rename(
        temp_path, hadoop_path
    ):
        raise FileExistsError(f"{path} already exists; is another run writing here?")


class TemporaryFolder:
    """A uniquely named folder that is deleted when Spark exits, unless removed earlier."""

    def __init__(self, spark: SparkSession | SparkContext, parent: str):
        self.path = join_path(parent, f"aeromart-{uuid.uuid4().hex}")
        self._file_system, self._location = _get_filesystem_and_path(spark, self.path)
        self._file_system.mkdirs(self._location)
        self._file_system.deleteOnExit(self._location)

    def remove(self) -> None:
        self._file_system.delete(self._location, True)
        self._file_system.cancelDeleteOnExit(self._location)


def _get_filesystem_and_path(
    spark: SparkSession | SparkContext, path: str
) -> tuple[JavaObject, JavaObject]:
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(str(path))
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
