"""Files as the regulator delivers them: ';'-separated Latin-1 text, plain or as members of ZIP archives.

Spark's CSV reader cannot open ZIP files, so a data source of its own plans
the read: the directories of all archives are looked up first, and each
member becomes one partition that reads only that member's bytes. Archives
and members of any size therefore load in bounded memory, and a lost task
repeats one member. Each member's header is resolved on its own and columns
are bound by name (trimmed, upper-cased), so reordered or missing columns are
handled. Lines longer than the header are dropped, short ones are padded with
nulls, and whatever cannot be read is reported as a row with a `problem`.
Only the decoding runs in Python; every filter and join after it is Spark's.
Text is read in blocks of whole lines. Arrow splits the blocks without
quotes; the others go record by record through the csv module.
"""

from __future__ import annotations

import csv
import io
import json
import sys
import zipfile
import zlib
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyarrow import csv as arrow_csv
from pyarrow import fs
from pyspark.cloudpickle import register_pickle_by_value
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

# Canonical ledger columns, in the order the regulator publishes them.
CANONICAL = ("DATA", "REG_ANS", "CD_CONTA_CONTABIL", "DESCRICAO", "VL_SALDO_INICIAL", "VL_SALDO_FINAL")
LEDGER_COLUMNS = {name.lower(): [name] for name in CANONICAL}
ENCODING = "ISO-8859-1"
BLOCK_BYTES = 1 << 20
DIRECTORIES_AT_ONCE = 32

# Executors receive this module's code with the task, so it need not be installed there.
register_pickle_by_value(sys.modules[__name__])

# What a damaged, encrypted or unusually compressed member raises when it is opened or read.
UNREADABLE = (zipfile.BadZipFile, zlib.error, EOFError, OSError, ValueError, RuntimeError, NotImplementedError)


@dataclass
class Member(InputPartition):
    """One delimited file, or what is wrong with it. `place` is its number in the archive's directory."""

    path: str
    name: str | None
    place: int | None = None
    problem: str | None = None


def _file_system(location: str) -> tuple[fs.FileSystem, str]:
    if location.startswith("file:"):
        return fs.LocalFileSystem(), "/" + location[len("file:") :].lstrip("/")
    return fs.FileSystem.from_uri(location) if "://" in location else (fs.LocalFileSystem(), location)


class _Lines:
    """The lines of a file as text, taken from blocks of whole lines; a quoted field may go on past its block."""

    def __init__(self, stream):
        self.stream = io.BufferedReader(stream)
        self.take(b"")

    def block(self) -> bytes:
        return self.stream.read(BLOCK_BYTES) + self.stream.readline()

    def take(self, block: bytes) -> None:
        text = block.decode(ENCODING)
        self.text, self.end = io.StringIO(text, newline=""), len(text)

    def left(self) -> bool:
        return self.text.tell() < self.end

    def __iter__(self) -> _Lines:
        return self

    def __next__(self) -> str:
        if not self.left():
            self.take(self.stream.readline())
        if not self.left():
            raise StopIteration
        return self.text.readline()


def split_plain(block: bytes, width: int, wanted: list[int]) -> tuple[int, np.ndarray, dict[int, pa.Array]] | None:
    """Split a block of lines that needs no rule for quotes or short lines; None if it does.

    Returns the number of lines, the places (from 0) of those with `width`
    fields, and their fields at the places `wanted`. Longer lines are left out.
    """
    if b'"' in block or block.count(b"\r") != block.count(b"\r\n"):
        return None
    too_long = []

    def judge(line) -> str:
        if line.actual_columns < width:
            return "error"
        too_long.append(line.number - 1)
        return "skip"

    names = [str(k) for k in range(width)]
    text = block if block.isascii() else block.decode(ENCODING).encode()
    try:
        table = arrow_csv.read_csv(
            io.BytesIO(text),
            arrow_csv.ReadOptions(column_names=names, use_threads=False, block_size=len(text) + 1),
            arrow_csv.ParseOptions(delimiter=";", quote_char=False, ignore_empty_lines=False, invalid_row_handler=judge),
            arrow_csv.ConvertOptions(column_types=dict.fromkeys(names, pa.string()), null_values=[""], strings_can_be_null=True, include_columns=[str(k) for k in wanted]),
        )
    except pa.ArrowInvalid:
        return None
    lines = table.num_rows + len(too_long)
    return lines, np.delete(np.arange(lines, dtype=np.int32), too_long), {k: table[str(k)].combine_chunks() for k in wanted}


class DeliveredReader(DataSourceReader):
    def __init__(self, options: dict[str, str]):
        self.location = options["path"]
        self.columns: dict[str, list[str]] = json.loads(options["columns"])
        self.first_csv_only = options.get("firstcsvonly", "false") == "true"
        self.zipped, self.plain = options.get("zipped", "true") == "true", options.get("plain", "true") == "true"

    def partitions(self) -> list[Member]:
        """All members of all files below the location, from the archives' directories alone."""
        system, root = _file_system(self.location)
        paths = sorted(f.path for f in system.get_file_info(fs.FileSelector(root, recursive=True)) if f.is_file)
        archives = [p for p in paths if self.zipped and p.lower().endswith(".zip")]
        with ThreadPoolExecutor(DIRECTORIES_AT_ONCE) as pool:
            found = [member for members in pool.map(lambda p: self._members(system, p), archives) for member in members]
        return found + [Member(p, p.rsplit("/", 1)[-1]) for p in paths if self.plain and p.lower().endswith((".csv", ".txt"))]

    def _members(self, system: fs.FileSystem, path: str) -> list[Member]:
        try:
            with system.open_input_file(path) as file, zipfile.ZipFile(file) as archive:
                names = [(k, i.filename.rsplit("/", 1)[-1]) for k, i in enumerate(archive.infolist()) if not i.is_dir()]
        except UNREADABLE:
            return [Member(path, None, problem="corrupt archive")]
        if self.first_csv_only:
            names = [(k, name) for k, name in names if name.lower().endswith(".csv")][:1]
            return [Member(path, name, k) for k, name in names] or [Member(path, None, problem="no '.csv' member")]
        return [Member(path, name, k, None if name.lower().endswith((".csv", ".txt")) else "not delimited") for k, name in names]

    def read(self, member: Member | None) -> Iterator[pa.RecordBatch]:
        """The records of one member; Spark asks once with no member if there are no files."""
        if getattr(member, "path", None) is None:
            return
        short = "/".join(member.path.split("/")[-2:])
        if member.problem:
            yield self._batch(short, member.name, [self._empty(member.problem)])
            return
        system, _ = _file_system(self.location)
        with system.open_input_file(member.path) as file:
            if member.place is None:
                yield from self._text(short, member.name, file)
                return
            with zipfile.ZipFile(file) as archive:
                info = archive.infolist()[member.place]
                if not self._is_intact(archive, info):
                    yield self._batch(short, member.name, [self._empty("corrupt member")])
                    return
                with archive.open(info) as stream:
                    yield from self._text(short, member.name, stream)

    @staticmethod
    def _is_intact(archive: zipfile.ZipFile, info: zipfile.ZipInfo) -> bool:
        """Decompress the member once, discarding the bytes, to check its CRC before any row is given out."""
        try:
            with archive.open(info) as stream:
                while stream.read(1 << 20):
                    pass
            return True
        except UNREADABLE:
            return False

    def _text(self, path: str, name: str, stream) -> Iterator[pa.RecordBatch]:
        """The header as a row of its own, then all lines, bound by the header's names."""
        csv.field_size_limit(2**31 - 1)  # a stray quote can join many lines into one field
        lines = _Lines(stream)
        reader = csv.reader(lines, delimiter=";", quotechar='"')
        header = next(reader, None)
        if header is None:
            yield self._batch(path, name, [self._empty("empty file")])
            return
        names = [h.strip().upper() for h in header]
        where = [next((names.index(a) for a in aliases if a in names), -1) for aliases in self.columns.values()]
        present = sum(1 << k for k, at in enumerate(where) if at >= 0)
        yield self._batch(path, name, [(1, present, *[None] * len(where), header, None)])
        wanted, line_no = sorted({at for at in where if at >= 0}), 2
        while lines.left() or (block := lines.block()):
            if not lines.left():
                plain = split_plain(block, len(names), wanted) if wanted else None
                if plain:
                    count, places, fields = plain
                    absent = pa.nulls(len(places), pa.string())
                    yield self._arrow(path, name, [pa.array(places + np.int32(line_no)), pa.repeat(pa.scalar(present, pa.int32()), len(places)), *(fields.get(at, absent) for at in where)])
                    line_no += count
                    continue
                lines.take(block)
            rows = []
            try:
                while lines.left():
                    fields = next(reader)
                    if len(fields) <= len(names):
                        rows.append((line_no, present, *((fields[i] or None) if 0 <= i < len(fields) else None for i in where), None, None))
                    line_no += 1
            except csv.Error:
                yield self._batch(path, name, [*rows, self._empty("unreadable text")])
                return
            yield self._batch(path, name, rows)

    def _empty(self, problem: str) -> tuple:
        return (None, None, *[None] * len(self.columns), None, problem)

    def _batch(self, path: str, name: str | None, rows: list[tuple]) -> pa.RecordBatch:
        types = [pa.int32(), pa.int32(), *[pa.string()] * len(self.columns), pa.list_(pa.string()), pa.string()]
        return self._arrow(path, name, [pa.array(column, type=t) for column, t in zip(zip(*rows), types)] if rows else [pa.array([], type=t) for t in types])

    def _arrow(self, path: str, name: str | None, values: list[pa.Array]) -> pa.RecordBatch:
        """A batch of one file's records; `header` and `problem` may be left out at the end of `values`."""
        count, columns = len(values[0]), ["line_no", "present", *self.columns, "header", "problem"]
        who = [pa.repeat(pa.scalar(text, pa.string()), count) for text in (path, name)]
        missing = [pa.nulls(count, pa.list_(pa.string())), pa.nulls(count, pa.string())][len(values) - len(columns) + 2 :]
        return pa.RecordBatch.from_arrays([*who, *values, *missing], names=["archive_path", "member_name", *columns])


class DeliveredFiles(DataSource):
    """Options: `columns` (JSON: output name to the header names that may hold it, best first), `firstCsvOnly`, `zipped`, `plain`."""

    @classmethod
    def name(cls) -> str:
        return "delivered"

    def schema(self) -> str:
        columns = "".join(f"{c} string, " for c in json.loads(self.options["columns"]))
        return f"archive_path string, member_name string, line_no int, present int, {columns}header array<string>, problem string"

    def reader(self, schema) -> DeliveredReader:
        return DeliveredReader({k.lower(): v for k, v in self.options.items()})


def scan_delivered(spark: SparkSession, path: str, columns: dict[str, list[str]], **options: bool) -> DataFrame:
    """Every record of every delimited file and ZIP member below `path`, with its file and place.

    archive_path is a file's folder and name, as 'YYYY/QTYYYY.zip'. Line 1 is
    a member's header, listed in `header` as it stands; the other lines hold
    the named columns, an empty field as null. `present` has bit k set if the
    member has column k. What cannot be read has a `problem` and no lines,
    but for text that breaks off: there, the lines before the break stay.
    """
    spark.dataSource.register(DeliveredFiles)
    given = {"firstCsvOnly": False, "zipped": True, "plain": True, **options}
    return spark.read.format("delivered").options(columns=json.dumps(columns), **{k: str(v).lower() for k, v in given.items()}).load(path)


def has_column(columns: dict[str, list[str]], name: str):
    """Whether the member that a record comes from has the column `name`."""
    return F.col("present").bitwiseAND(1 << list(columns).index(name)) != 0


def read_ledger_archives(spark: SparkSession, path: str) -> DataFrame:
    """All lines of the ledger archives (ZIP files) below `path`, with the canonical columns."""
    records = scan_delivered(spark, path, LEDGER_COLUMNS, plain=False).where("line_no > 1")
    return records.select("archive_path", "member_name", "line_no", *LEDGER_COLUMNS)


def read_ledger_files(spark: SparkSession, path: str) -> DataFrame:
    """Like `read_ledger_archives`, for ledger files delivered unzipped; each is its own member."""
    records = scan_delivered(spark, path, LEDGER_COLUMNS, zipped=False).where("line_no > 1")
    return records.select("archive_path", "member_name", "line_no", *LEDGER_COLUMNS)
