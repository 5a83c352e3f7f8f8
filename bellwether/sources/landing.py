"""The landing zone, stored as a directory tree of JSON files or as a table with one file per row.

Both backends return the same DataFrames (`object_key`, `body`), so loads and audits run on either. The table
backend is faster for replaying history because it avoids listing and opening millions of small files.
"""

import json
import math
import posixpath
import re
import uuid
from collections.abc import Iterator, Sequence
from copy import copy
from datetime import date
from functools import partial

import pyarrow as pa
from pyarrow import fs as arrow_fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    count,
    lit,
    octet_length,
    replace,
    substring,
    timestamp_micros,
    timestamp_seconds,
    try_url_decode,
    unix_micros,
)
from pyspark.sql.pandas.types import from_arrow_schema, from_arrow_type

from bellwether.functions import keys
from bellwether.session import (
    target_parallelism,
    run_folder,
    repartition_across_cores,
    tuned,
    materialize_parquet,
)
from bellwether.sources.files import Folder
from bellwether.sources.tables import KEEP_OLD_FILES, empty_frame, read_table

FILE_SCHEMA = "object_key string, body string"

# Metadata columns that distinguish versions of a file under the same key without reading its contents.
FILE_VERSION = ("object_key", "landed_ts", "file_size")
_VERSIONED_SCHEMA = (
    "object_key string, landed_ts timestamp, file_size long, body string"
)

_LISTING_SCHEMA = pa.schema(
    {"name": pa.string(), "micros": pa.int64(), "file_size": pa.int64()}
)
_FILE_CONTENT_TYPE = pa.struct(
    {"micros": pa.int64(), "file_size": pa.int64(), "body": pa.binary()}
)

# Target average input per read task. These only affect performance, not results.
FILES_PER_TASK = 4096
BYTES_PER_TASK = 16 << 20

# Holds one small notification per `put`, listing the days that received files. Spark's readers skip this folder name.
_ARRIVALS = "_arrivals"

# Valid in an object key but unsafe in a path: hidden, relative or empty segments, and reserved characters.
_UNSAFE_IN_PATH = re.compile(r"[%:\\\x00-\x1f]|(?:^|(?<=/))[._/]|[/_]\Z")
# Paths that Spark's readers also ignore: hidden files and folders, and in-progress copies.
_HIDDEN = re.compile(r"(?:^|/)\.|(?:(?:^|/)_[^/=]*|\._COPYING_)(?:/|\Z)")
# A segment over the file system's length limit is split into nested folders, joined by this continuation marker.
_MAX_NAME_BYTES, _CONTINUED = 255, "%/%"


def _open_filesystem(uri: str) -> tuple[arrow_fs.FileSystem, str]:
    return arrow_fs.FileSystem.from_uri(re.sub(r"^s3[an]:", "s3:", uri))


def _file_name(key: str) -> str:
    """Encode an object key as a valid, non-hidden path, escaping or splitting segments only where needed."""
    segments = _UNSAFE_IN_PATH.sub(
        lambda match: f"%{ord(match.group()):02X}", key
    ).split("/")
    return "/".join(
        (
            segment
            if len(segment.encode()) <= _MAX_NAME_BYTES
            else _CONTINUED.join(re.findall(".{1,60}", segment))
        )
        for segment in segments
    )


def _object_key(file_name: Column) -> Column:
    """Decode a path to its object key. This is the inverse of `_file_name`."""
    joined = replace(file_name, lit(_CONTINUED), lit(""))
    return coalesce(
        try_url_decode(replace(joined, lit("+"), lit("%2B"))), file_name
    ).alias("object_key")


def _put_files(uri: str, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Write each row to its own file. Task retries are idempotent: they write the same bytes to the same paths."""
    fs, root = _open_filesystem(uri)
    # Object store uploads are atomic. File systems need a temporary file and a rename for the same guarantee.
    needs_rename = fs.type_name in ("local", "hdfs")
    created_folders = set()
    for batch in batches:
        for key, body in zip(
            batch["object_key"].to_pylist(), batch["body"].cast(pa.binary()).to_pylist()
        ):
            target = f"{root}/{_file_name(key)}"
            folder = posixpath.dirname(target)
            if needs_rename and folder not in created_folders:
                fs.create_dir(folder)
                created_folders.add(folder)
            write_path = (
                f"{folder}/.draft-{uuid.uuid4().hex}" if needs_rename else target
            )
            with fs.open_output_stream(write_path, compression=None) as stream:
                stream.write(body)
            if needs_rename:
                fs.move(write_path, target)
        yield batch.select(["object_key"])


def _file_version(entry: arrow_fs.FileInfo) -> dict[str, int]:
    # Warehouses track loaded files by modification time at millisecond precision (microsecond for empty files).
    micros = entry.mtime_ns // 1000
    return {
        "micros": micros - micros % 1000 if entry.size else micros,
        "file_size": entry.size,
    }


def _list_files(
    uri: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    fs, root = _open_filesystem(uri)
    for batch in batches:
        for folder in batch["folder"].to_pylist():
            entries = fs.get_file_info(
                arrow_fs.FileSelector(f"{root}/{folder}", recursive=True)
            )
            for start in range(0, len(entries), FILES_PER_TASK):
                files = (
                    entry
                    for entry in entries[start : start + FILES_PER_TASK]
                    if entry.is_file
                )
                rows = (
                    {
                        "name": entry.path.removeprefix(f"{root}/"),
                        **_file_version(entry),
                    }
                    for entry in files
                )
                yield pa.RecordBatch.from_pylist(
                    [row for row in rows if not _HIDDEN.search(row["name"])],
                    _LISTING_SCHEMA,
                )


def _read_file(uri: str, name: Column) -> Column:
    """Read a file's `body` and refresh its version metadata, in case it was replaced after being listed."""

    @arrow_udf(from_arrow_type(_FILE_CONTENT_TYPE))
    def read_contents(names: pa.Array) -> pa.Array:
        fs, root = _open_filesystem(uri)
        rows = []
        for path in (f"{root}/{name}" for name in names.to_pylist()):
            entry = fs.get_file_info(path)
            with fs.open_input_file(path) as file:
                rows.append({**_file_version(entry), "body": file.read()})
        return pa.array(rows, _FILE_CONTENT_TYPE)

    return read_contents(name)


class LandingFolder:
    """A landing zone backed by a root folder, with one file per object key."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = tuned(spark)
        self.root = Folder(spark, root)
        self.root.create()
        self._seen: DataFrame | None = None

    def put(self, files: DataFrame) -> int:
        """Write one file per row, overwriting only those keys, and return the file count. Keys must be unique.

        Executors write the files directly because Spark's writers do not support custom file names.
        """
        repartitioned = repartition_across_cores(
            files.select("object_key", "body"), "object_key"
        )
        written_keys = repartitioned.mapInArrow(
            partial(_put_files, self.root.uri), "object_key string"
        )
        counts_by_day = dict(
            written_keys.groupBy(keys.folder_date(col("object_key"))).count().collect()
        )
        self.announce([day for day in counts_by_day if day])
        return sum(counts_by_day.values())

    def announce(self, days: Sequence[date]) -> None:
        """Notify the landing stream that these days have new or replaced files. `put` calls this automatically."""
        if days:
            records = "\n".join(json.dumps({"day": day.isoformat()}) for day in days)
            self.root.publish_text(f"{_ARRIVALS}/{uuid.uuid4().hex}.json", records)

    def days(self) -> list[date]:
        """Return the days that have a folder, in ascending order."""
        days = []
        for folder in self.root.subfolders(f"{keys.LANDING_PREFIX}/????/??/??"):
            try:
                days.append(date.fromisoformat("-".join(folder.split("/")[1:])))
            except ValueError:
                continue
        return sorted(days)

    def read(self, days: Sequence[date] | None = None) -> DataFrame:
        """Read the files for `days`, or all files if None. Only the requested folders are listed."""
        return self.read_versions(days).select("object_key", "body")

    def read_versions(self, days: Sequence[date] | None = None) -> DataFrame:
        """Read files with their `FILE_VERSION` columns. Executors list folders eagerly and open files lazily."""
        folders = self._folders(days)
        if not folders:
            return empty_frame(self.spark, _VERSIONED_SCHEMA)
        listing = materialize_parquet(self._listing(folders), "listing")
        file_count, total_bytes = listing.select(count("*"), F.sum("file_size")).first()
        if not file_count:
            return empty_frame(self.spark, _VERSIONED_SCHEMA)
        cores = self.spark.sparkContext.defaultParallelism
        num_tasks = math.ceil(
            max(
                min(file_count, cores),
                file_count / FILES_PER_TASK,
                total_bytes / BYTES_PER_TASK,
            )
        )
        # Partition by object key so downstream per-file operations do not need to shuffle the observations.
        files = listing.repartition(num_tasks, "object_key").withColumn(
            "file", _read_file(self.root.uri, col("name"))
        )
        landed_ts = timestamp_micros("file.micros")
        body = col("file.body").cast("string")
        return files.select(
            "object_key",
            landed_ts.alias("landed_ts"),
            "file.file_size",
            body.alias("body"),
        )

    def read_unseen(self, days: Sequence[date], seen: DataFrame) -> DataFrame | None:
        """Read loadable file versions not in `seen`, or return None if there are none. No other files are opened."""
        filtered_landing = copy(self)
        filtered_landing._seen = seen
        files = filtered_landing.read_versions(days).where(
            keys.is_loadable(col("object_key"))
        )
        return None if files.isEmpty() else files

    def arrivals(self, max_files_per_trigger: int) -> DataFrame:
        """Return a stream of arrival notifications, with one row per `day` of each `put` or `announce` call."""
        reader = self.spark.readStream.schema("day string").options(
            maxFilesPerTrigger=max_files_per_trigger, **KEEP_OLD_FILES
        )
        return reader.json(self.root / f"{_ARRIVALS}/*.json").select(
            col("day").cast("date")
        )

    def _listing(self, folders: list[str]) -> DataFrame:
        """List each file's `name` and version. Empty files are included because they must be reported as broken."""
        folders_df = self.spark.createDataFrame(pa.table({"folder": folders}))
        listing = folders_df.mapInArrow(
            partial(_list_files, self.root.uri), from_arrow_schema(_LISTING_SCHEMA)
        ).select(
            "name",
            _object_key(col("name")),
            timestamp_micros("micros").alias("landed_ts"),
            "file_size",
        )
        return (
            listing
            if self._seen is None
            else listing.join(self._seen, list(FILE_VERSION), "left_anti")
        )

    def _folders(self, days: Sequence[date] | None) -> list[str]:
        folders = (
            [""] if days is None else sorted({keys.day_prefix(day) for day in days})
        )
        return [folder for folder in folders if self.root.exists(folder)]


class LandingTable:
    """A landing zone backed by a table of `object_key`, `body` and, if files are ever replaced, `landed_ts`."""

    def __init__(self, files: DataFrame):
        landed_ts = (
            col("landed_ts")
            if "landed_ts" in files.columns
            else timestamp_seconds(lit(0))
        )
        size = octet_length("body").cast("long")
        self.files = files.select(
            "object_key", landed_ts.alias("landed_ts"), size.alias("file_size"), "body"
        )

    def days(self) -> list[date]:
        """Return the days that have a folder, in ascending order."""
        days = (
            self.files.select(keys.folder_date(col("object_key"))).distinct().collect()
        )
        return sorted(day for (day,) in days if day)

    def read(self, days: Sequence[date] | None = None) -> DataFrame:
        """Read the files for `days`, or all files if None. The key range predicate is pushed down to the scan."""
        return self._scan(days).select("object_key", "body")

    def read_versions(self, days: Sequence[date] | None = None) -> DataFrame:
        """Read files with their `FILE_VERSION` columns, repartitioned because one day spans few scan tasks."""
        return self._scan(days).repartition(
            target_parallelism(self.files.sparkSession), "object_key"
        )

    def _scan(self, days: Sequence[date] | None) -> DataFrame:
        if days is None:
            return self.files
        if not days:
            return empty_frame(self.files.sparkSession, _VERSIONED_SCHEMA)
        key = col("object_key")
        prefixes = sorted(keys.day_prefix(day) for day in days)
        in_range = key.between(prefixes[0], prefixes[-1]) | key.startswith(prefixes[-1])
        return self.files.where(
            in_range & substring(key, 1, len(prefixes[0])).isin(prefixes)
        )

    def read_unseen(self, days: Sequence[date], seen: DataFrame) -> DataFrame | None:
        """Read loadable file versions not in `seen`, or return None if there are none."""
        files = self._scan(days).where(keys.is_loadable(col("object_key")))
        unseen = files.join(seen, list(FILE_VERSION), "left_anti")
        (earliest,) = unseen.select(unix_micros(F.min("landed_ts"))).first()
        # This filter is pushed down to the scan, so rows older than the earliest unseen file are not read again.
        return (
            None
            if earliest is None
            else unseen.where(col("landed_ts") >= timestamp_micros(lit(earliest)))
        )


Landing = LandingFolder | LandingTable


def landing_table(spark: SparkSession, data_dir: str) -> LandingTable:
    return LandingTable(read_table(spark, data_dir, "landing_files"))


def restore_landing(spark: SparkSession, data_dir: str) -> LandingFolder:
    """Export the landing table in `data_dir`, unchanged, to a new directory tree in the shared folder."""
    landing = LandingFolder(spark, run_folder(spark, "landing"))
    landing.put(landing_table(spark, data_dir).read())
    return landing
