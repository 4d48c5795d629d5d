"""Small-file I/O and listings via the Hadoop FileSystem API, for any storage Spark supports."""

import json
import re

from pyspark.sql import SparkSession

# Marker and metadata files that Spark, Hadoop and this library write alongside data files.
_MARKER_FILE_PATTERN = re.compile(
    r"_(SUCCESS|COMMITTED|WITHDRAWN|LOSSLESS|schema|temporary|(spark_|common_)?metadata)|\..*\.crc"
)


def resolve_hadoop_path(spark: SparkSession, location: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` for a location."""
    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def exists(spark: SparkSession, location: str) -> bool:
    fs, path = resolve_hadoop_path(spark, location)
    return fs.exists(path)


def require_paths_absent(spark: SparkSession, *locations: str) -> None:
    if existing := [location for location in locations if exists(spark, location)]:
        raise FileExistsError(
            f"Nothing is overwritten, and these paths are in use: {existing}"
        )


def get_qualified_uri(spark: SparkSession, location: str) -> str:
    """Return the fully qualified URI of a location, which resolves the same for every reader."""
    fs, path = resolve_hadoop_path(spark, location)
    return fs.makeQualified(path).toString()


def get_folder_path(spark: SparkSession, location: str) -> str:
    """Return the absolute path of a folder, or of a file's parent, without scheme or host."""
    fs, path = resolve_hadoop_path(spark, location)
    path = fs.makeQualified(path)
    folder = path if fs.getFileStatus(path).isDirectory() else path.getParent()
    return folder.toUri().getPath().rstrip("/")


def escape_glob(name: str) -> str:
    """Escape glob metacharacters so that Spark and Hadoop treat a file name literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", name)


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted paths that match a glob pattern."""
    fs, path = resolve_hadoop_path(spark, pattern)
    return sorted(status.getPath().toString() for status in fs.globStatus(path) or [])


def list_hidden_entries(spark: SparkSession, location: str) -> list[str]:
    """List entries at or below a location that Spark skips due to a leading ``_`` or ``.``.

    Known marker files are excluded. Paths are relative to the result of ``get_folder_path``.
    """
    fs, path = resolve_hadoop_path(spark, location)
    root, hidden_paths = get_folder_path(spark, location), (
        [path] if path.getName()[:1] in ("_", ".") else []
    )
    level_glob = escape_glob(get_qualified_uri(spark, location))
    while True:
        statuses = fs.globStatus(resolve_hadoop_path(spark, f"{level_glob}/[_.]*")[1])
        hidden_paths += [status.getPath() for status in statuses or []]
        level_glob += "/[^_.]*"
        if not fs.globStatus(resolve_hadoop_path(spark, level_glob)[1]):
            break
    # A name such as _day=3 is a partition folder, which Spark does read.
    skipped = [
        entry for entry in hidden_paths if not re.fullmatch(r"_.*=.*", entry.getName())
    ]
    non_markers = [
        entry
        for entry in skipped
        if not _MARKER_FILE_PATTERN.fullmatch(entry.getName())
    ]
    uris = [fs.makeQualified(entry).toUri() for entry in non_markers]
    return sorted(uri.getPath()[len(root) + 1 :] for uri in uris)


def rename(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or folder. Fail if the target already exists."""
    fs, path = resolve_hadoop_path(spark, target)
    if fs.exists(path):
        raise FileExistsError(target)
    if not fs.rename(resolve_hadoop_path(spark, source)[1], path):
        raise OSError(f"Could not rename {source} to {target}")


def write_bytes(spark: SparkSession, location: str, content: bytes) -> None:
    """Write a new file, creating parent folders as needed. Fail if the file already exists."""
    fs, path = resolve_hadoop_path(spark, location)
    stream = fs.create(path, False)
    try:
        stream.write(content)
    finally:
        stream.close()


def read_bytes(spark: SparkSession, location: str) -> bytes:
    fs, path = resolve_hadoop_path(spark, location)
    stream = fs.open(path)
    try:
        return bytes(stream.readAllBytes())
    finally:
        stream.close()


def write_text(spark: SparkSession, location: str, text: str) -> None:
    write_bytes(spark, location, text.encode("utf-8"))


def read_text(spark: SparkSession, location: str) -> str:
    return read_bytes(spark, location).decode("utf-8")


def write_json(
    spark: SparkSession, location: str, values: dict, indent: int | None = None
) -> None:
    write_text(
        spark, location, json.dumps(values, indent=indent, ensure_ascii=False) + "\n"
    )


def read_json(spark: SparkSession, location: str) -> dict:
    return json.loads(read_text(spark, location))
