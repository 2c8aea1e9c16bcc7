"""Outputs that replace each other whole.

``write_output`` adds a new folder ``<out_dir>/<name>/<version>``; a version
counts once Spark's committer has written its ``_SUCCESS`` marker, and
``read_output`` takes the newest committed version. ``publish`` puts a table
at ``<out_dir>/<name>`` itself, where any program finds it by name. Either
way a job that stops half way never exposes a partial output, and nothing the
library did not create in the same run is ever deleted: earlier versions stay
until a retention job removes them.
"""

from __future__ import annotations

import hashlib
import time
import uuid

from pyspark.sql import DataFrame, SparkSession

from siting.sources.schemas import CLEAN_STATIONS

CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "quote": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
}
# Quoted values may span lines, so a CSV file is read by one task, whole. A
# table is cut into files of this many rows to keep that task small.
CSV_FILE_ROWS = 200_000


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def lasting_dir(spark: SparkSession, source: str, job: str, by_file: bool = False) -> str:
    """Where a job keeps its outputs and progress for one input, the same in every session.

    The root is the session's ``spark.siting.output.dir`` or else a folder in
    its warehouse, which lasts beyond the session, unlike a checkpoint folder.
    Inputs are told apart by their full path. With ``by_file``, an input that
    is a single file gets a new place once that file is rewritten, for jobs
    that follow files and would take the rewritten one for the old.
    """
    root = spark.conf.get("spark.siting.output.dir", None)
    root = root or f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/siting-outputs"
    fs, path = _fs(spark, source)
    known_by = path.makeQualified(fs.getUri(), fs.getWorkingDirectory()).toString()
    if by_file and fs.exists(path) and fs.getFileStatus(path).isFile():
        status = fs.getFileStatus(path)
        known_by += f":{status.getModificationTime()}:{status.getLen()}"
    return f"{root.rstrip('/')}/{path.getName()}-{hashlib.sha256(known_by.encode()).hexdigest()[:12]}/{job}"


def new_version() -> str:
    """A version name that sorts after every earlier one."""
    return f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


def write_output(df: DataFrame, out_dir: str, name: str, fmt: str = "parquet", version: str | None = None) -> str:
    """Write ``df`` as a new version of output ``name`` and return its path."""
    path = f"{out_dir.rstrip('/')}/{name}/{version or new_version()}"
    writer = df.write.mode("errorifexists").format(fmt)
    if fmt == "csv":
        writer = writer.options(**CSV_OPTIONS, maxRecordsPerFile=CSV_FILE_ROWS)
    writer.save(path)
    return path


def committed_versions(spark: SparkSession, out_dir: str, name: str) -> list[str]:
    """Paths of the committed versions of an output, oldest first."""
    fs, root = _fs(spark, f"{out_dir.rstrip('/')}/{name}")
    if not fs.exists(root):
        return []
    found = []
    for status in fs.listStatus(root):
        if status.isDirectory():
            child = status.getPath()
            marker = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(child, "_SUCCESS")
            if fs.exists(marker):
                found.append(child.toString())
    return sorted(found, key=lambda p: p.rsplit("/", 1)[-1])


def latest_output(spark: SparkSession, out_dir: str, name: str) -> str:
    versions = committed_versions(spark, out_dir, name)
    if not versions:
        raise FileNotFoundError(f"output {name!r} has no committed version under {out_dir}")
    return versions[-1]


def read_output(spark: SparkSession, out_dir: str, name: str, fmt: str = "parquet", schema=None) -> DataFrame:
    """Read the newest committed version of an output."""
    reader = spark.read.format(fmt)
    if fmt == "csv":
        reader = reader.options(**CSV_OPTIONS)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.load(latest_output(spark, out_dir, name))


def put_in_place(spark: SparkSession, staged: str, path: str, aside: str) -> None:
    """Move the finished folder ``staged`` to ``path``; what lay there moves to ``aside``.

    Two renames, so readers of a file system see the name missing for a
    moment at most. If the second rename fails, the earlier table moves back.
    """
    fs, target = _fs(spark, path)
    _, new = _fs(spark, staged)
    _, old = _fs(spark, aside)
    for place in (target, old):
        fs.mkdirs(place.getParent())
    replaces = fs.exists(target)
    if replaces and not fs.rename(target, old):
        raise OSError(f"could not set aside {path}")
    moved = False
    try:
        moved = fs.rename(new, target)
    finally:
        if replaces and not moved:
            fs.rename(old, target)
    if not moved:
        raise OSError(f"could not move {staged} to {path}")


def put_back(spark: SparkSession, out_dir: str, name: str) -> None:
    """Restore the table ``name`` if a run was stopped between the two renames of ``put_in_place``."""
    fs, target = _fs(spark, f"{out_dir}/{name}")
    _, aside = _fs(spark, f"{out_dir}/_replaced/{name}")
    if not fs.exists(target) and fs.exists(aside):
        earlier = sorted((s.getPath() for s in fs.listStatus(aside)), key=lambda p: p.getName())
        if earlier:
            fs.rename(earlier[-1], target)


def publish(df: DataFrame, out_dir: str, name: str, fmt: str = "csv") -> str:
    """Replace the table at ``<out_dir>/<name>`` whole and return that path.

    The table is written beside it first and takes the name only once it is
    complete, so a run that fails or is stopped leaves the earlier table. That
    one is kept under ``<out_dir>/_replaced``.
    """
    spark, out_dir, version = df.sparkSession, out_dir.rstrip("/"), new_version()
    put_back(spark, out_dir, name)
    staged = write_output(df, f"{out_dir}/_staging", name, fmt, version)
    put_in_place(spark, staged, f"{out_dir}/{name}", f"{out_dir}/_replaced/{name}/{version}")
    return f"{out_dir}/{name}"


def write_csv(df: DataFrame, path: str) -> None:
    """Headed CSV at ``path`` that keeps quotes, newlines, padding and leading zeros; replaces an earlier one whole."""
    folder, name = path.rstrip("/").rsplit("/", 1)
    publish(df, folder, name, "csv")


def scan_csv_strings(
    spark: SparkSession, path: str, multi_line: bool = True, null_tokens: bool = True
) -> DataFrame:
    """Read headed CSV with every column as text; empty fields become null.

    With ``null_tokens`` the missing-value tokens (``NA``, ``N/A``, ``NaN``
    and the like) become null too, as for files exported by other tools.
    ``multi_line`` allows quoted values that span lines; such files cannot
    be split, so turn it off for large single-line exports to let Spark
    read one file with many tasks.
    """
    from siting.functions import null_if_token

    text = (
        spark.read.options(**CSV_OPTIONS)
        .option("multiLine", "true" if multi_line else "false")
        .option("inferSchema", "false")
        .csv(path)
    )
    if not null_tokens:
        return text
    return text.select(*[null_if_token(f"`{c}`").alias(c) for c in text.columns])


def read_csv_typed(
    spark: SparkSession, path: str, schema=CLEAN_STATIONS, multi_line: bool = True, null_tokens: bool = False
) -> DataFrame:
    """Read a headed CSV export, binding columns by header name and casting to ``schema``.

    Every column is read as text first, so a header order that differs from
    the schema cannot shift values between columns; a column missing from
    the file reads as null. Only empty fields read as null unless
    ``null_tokens`` is set, so this library's own exports come back as
    written.
    """
    from pyspark.sql import functions as F

    text = scan_csv_strings(spark, path, multi_line, null_tokens)
    present = set(text.columns)
    cols = []
    for field in schema.fields:
        if field.name in present:
            cols.append(F.col(f"`{field.name}`").try_cast(field.dataType).alias(field.name))
        else:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
    return text.select(*cols)
