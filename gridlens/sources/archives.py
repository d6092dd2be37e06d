"""Executor-side readers and writers for named files and ZIP archives.

Archives are exchanged by file name, but Spark generates its own part file names and has no ZIP codec.
"""

import io
import uuid
import zipfile
from collections.abc import Iterable, Iterator, Sequence
from contextlib import ExitStack, contextmanager
from functools import partial
from itertools import groupby, islice
from typing import IO
from urllib.parse import unquote

import numpy as np
import pyarrow as pa
from pyarrow import compute as pc
from pyarrow import fs as arrow_fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit, struct, when

from gridlens.operators.arrow import (
    Columns,
    map_rows,
    mark_group_starts,
    scalar,
    slice_batches,
)
from gridlens.runtime import materialize, spread
from gridlens.sources.storage import Folder

Root = tuple[arrow_fs.FileSystem, str]

# Maps PyArrow S3 options to the equivalent Hadoop configuration keys.
_S3_OPTIONS = {
    "access_key": "fs.s3a.access.key",
    "secret_key": "fs.s3a.secret.key",
    "session_token": "fs.s3a.session.token",
    "endpoint_override": "fs.s3a.endpoint",
    "region": "fs.s3a.endpoint.region",
}
_FILES_PER_BATCH = 4
_LINES_PER_BATCH = 10_000


def unzip(files: DataFrame) -> DataFrame:
    """Replace each archive's ``file_bytes`` with the contents of its single member.

    If extraction fails, ``file_bytes`` is null and ``problem`` holds the reason.
    """
    passthrough_columns = [name for name in files.columns if name != "file_bytes"]
    return map_rows(
        files,
        passthrough_columns,
        _unzip_batch,
        "file_bytes binary, problem string",
        _FILES_PER_BATCH,
    )


def write_files(
    lines: DataFrame, root: str, file_keys: list[str], header: str
) -> DataFrame:
    """Write each ``line`` in ``seq`` order to its ``path`` under ``root``; a null line only creates the file.

    ``file_keys`` identify a file. A path ending in ``.zip`` produces an archive with a single member,
    named without that suffix. Lines are streamed to a temporary file that is then renamed, so memory
    use is constant and retries are idempotent.

    Writing is lazy: it happens when the returned manifest (``file_keys``, ``path``, ``n_lines``) is computed.
    """
    return _write(lines, root, file_keys, header, remarks=[])


def write_files_and_report(
    lines: DataFrame,
    root: str,
    file_keys: list[str],
    header: str,
    notable: Column,
    columns: Sequence[str],
) -> tuple[DataFrame, DataFrame]:
    """Write files like :func:`write_files`, but eagerly, and return the manifest and a report of flagged rows.

    The report holds the file keys and ``columns`` of rows matching ``notable``. Both results come from a
    single pass, which avoids storing or reparsing all lines to report on a few. Rows with a null ``path``
    are checked for the report but not written.
    """
    with_flags = lines.withColumn("_remark", when(notable, struct(*columns)))
    result = materialize(
        _write(with_flags, root, file_keys, header, remarks=["_remark"])
    )
    manifest = result.filter("n_lines IS NOT NULL").drop("_remark")
    return manifest, result.filter("n_lines IS NULL").select(*file_keys, "_remark.*")


def fetch_files(manifest: DataFrame, root: str) -> DataFrame:
    """Read the file at each row's ``path`` under ``root`` into ``file_bytes``, without listing directories."""
    fetch = partial(_fetch_batch, root=_resolve_filesystem(manifest.sparkSession, root))
    return map_rows(
        spread(manifest, "path"),
        manifest.columns,
        fetch,
        "file_bytes binary",
        _FILES_PER_BATCH,
    )


def read_back_archives(manifest: DataFrame, root: str) -> DataFrame:
    """Read archives from :func:`write_files` as one row per ``line`` with a zero-based ``seq``, skipping headers.

    Unlike :func:`fetch_files`, this streams each file instead of loading it into memory.
    """
    schema = manifest.withColumns(
        {"seq": lit(None).cast("long"), "line": lit(None).cast("string")}
    ).schema
    read = partial(_stream_lines, root=_resolve_filesystem(manifest.sparkSession, root))
    return spread(manifest, "path").mapInArrow(read, schema)


def _write(
    lines: DataFrame, root: str, file_keys: list[str], header: str, remarks: list[str]
) -> DataFrame:
    rows = lines.select(*file_keys, "path", *remarks, "seq", "line")
    schema = rows.select(
        *file_keys, "path", *remarks, lit(None).cast("long").alias("n_lines")
    ).schema
    sorted_rows = (
        spread(rows, *file_keys).sortWithinPartitions(*file_keys, "seq").drop("seq")
    )
    write = partial(
        _write_partition,
        root=_resolve_filesystem(lines.sparkSession, root),
        file_keys=file_keys,
        header=header,
    )
    return sorted_rows.mapInArrow(write, schema)


def _read_single_member(content: bytes | None) -> tuple[bytes | None, str | None]:
    if content is None:
        return None, "no_content"
    try:
        with zipfile.ZipFile(io.BytesIO(content)) as archive:
            members = archive.infolist()
            return (
                (archive.read(members[0]), None)
                if len(members) == 1
                else (None, "not_one_member")
            )
    except MemoryError:
        raise
    except Exception:
        # Each compression codec raises different exception types for corrupt data.
        return None, "damaged"


def _unzip_batch(batch: pa.RecordBatch) -> Columns:
    contents, errors = zip(
        *map(_read_single_member, batch["file_bytes"].to_pylist()), strict=True
    )
    return {"file_bytes": contents, "problem": errors}


def _resolve_filesystem(spark: SparkSession, path: str) -> Root:
    """Resolve the PyArrow filesystem and base path to send to tasks. Fails fast on unsupported storage."""
    folder = Folder(spark, path)
    scheme, _, location = folder.uri.partition(":")
    if scheme == "s3a":
        options = {
            option: folder.setting(name)
            for option, name in _S3_OPTIONS.items()
            if folder.setting(name)
        }
        return arrow_fs.S3FileSystem(**options), unquote(location.removeprefix("//"))
    try:
        return arrow_fs.FileSystem.from_uri(folder.uri)
    except pa.ArrowInvalid as error:
        raise ValueError(
            f"Archives are written through PyArrow, which can't open {folder.uri}."
        ) from error


def _fetch_batch(batch: pa.RecordBatch, root: Root) -> Columns:
    storage, base = root
    contents = []
    for path in batch["path"].to_pylist():
        with storage.open_input_stream(f"{base}/{path}", compression=None) as stream:
            contents.append(stream.read())
    return {"file_bytes": contents}


def _stream_lines(
    batches: Iterable[pa.RecordBatch], root: Root
) -> Iterator[pa.RecordBatch]:
    storage, base = root
    for entry in slice_batches(batches, 1):
        with storage.open_input_file(
            f"{base}/{scalar(entry, 'path')}"
        ) as file, zipfile.ZipFile(file) as archive:
            lines = islice(
                io.TextIOWrapper(archive.open(archive.namelist()[0]), "utf-8"), 1, None
            )
            n_read = 0
            while chunk := list(islice(lines, _LINES_PER_BATCH)):
                rows = entry.take(np.zeros(len(chunk), dtype=int))
                rows = rows.append_column(
                    "seq", pa.array(n_read + np.arange(len(chunk)))
                )
                yield rows.append_column("line", pc.utf8_rtrim(pa.array(chunk), "\n"))
                n_read += len(chunk)


@contextmanager
def _open_atomic_writer(storage: arrow_fs.FileSystem, path: str) -> Iterator[IO[bytes]]:
    """Yield an output stream to a temporary file that is moved to ``path`` on success."""
    folder, _, name = path.rpartition("/")
    temp_path = f"{folder}/.{uuid.uuid4().hex}.draft"
    storage.create_dir(folder)
    stream = storage.open_output_stream(
        temp_path, compression=None, buffer_size=1 << 20
    )
    try:
        with stream, ExitStack() as stack:
            if name.endswith(".zip"):
                archive = stack.enter_context(
                    zipfile.ZipFile(stream, "w", zipfile.ZIP_DEFLATED)
                )
                yield stack.enter_context(
                    archive.open(name.removesuffix(".zip"), "w", force_zip64=True)
                )
            else:
                yield stream
    except BaseException:
        storage.delete_file(temp_path)
        raise
    storage.move(temp_path, path)


def _split_batches_by_file(
    batches: Iterable[pa.RecordBatch], file_keys: list[str]
) -> Iterator[pa.RecordBatch]:
    for batch, starts in mark_group_starts(batches, file_keys):
        boundaries = np.union1d(np.flatnonzero(starts), [0, batch.num_rows])
        for start, end in zip(boundaries[:-1], boundaries[1:], strict=True):
            yield batch.slice(start, end - start)


def _flagged_manifest_rows(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield rows with a non-null ``_remark`` as manifest entries with a null ``n_lines``."""
    for batch in batches:
        if "_remark" in batch.column_names and batch["_remark"].null_count < len(batch):
            flagged = batch.drop_columns("line").filter(batch["_remark"].is_valid())
            yield flagged.append_column("n_lines", pa.nulls(len(flagged), pa.int64()))


def _write_partition(
    batches: Iterable[pa.RecordBatch], root: Root, file_keys: list[str], header: str
) -> Iterator[pa.RecordBatch]:
    storage, base = root
    for path, file_batches in groupby(
        _split_batches_by_file(batches, file_keys), key=partial(scalar, name="path")
    ):
        if path is None:
            yield from _flagged_manifest_rows(file_batches)
            continue
        n_lines = 0
        with _open_atomic_writer(storage, f"{base}/{path}") as stream:
            stream.write(f"{header}\n".encode())
            for batch in file_batches:
                entry, lines = (
                    batch.drop_columns("line").slice(0, 1),
                    batch["line"].drop_null(),
                )
                if len(lines):
                    line_list = pa.ListArray.from_arrays([0, len(lines)], lines)
                    stream.write(
                        pc.binary_join(line_list, pa.scalar("\n", lines.type))[
                            0
                        ].as_buffer()
                    )
                    stream.write(b"\n")
                n_lines += len(lines)
                yield from _flagged_manifest_rows([batch])
        yield entry.append_column("n_lines", pa.array([n_lines], pa.int64()))
