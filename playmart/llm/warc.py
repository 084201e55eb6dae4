"""Web archives (WARC 1.1) as a Spark data source, and writing pages to them.

Reading plans partitions of whole files. Of every record the headers are parsed
first; filters on header columns are applied there, and the payload of a record
that fails them, or that the schema doesn't ask for, is skipped without being
read into a value.
"""

from __future__ import annotations

import base64
import gzip
import io
import json
import re
import uuid
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import (
    DataSource, DataSourceReader, DataSourceWriter, EqualTo, Filter, In, InputPartition, IsNotNull, WriterCommitMessage,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from playmart.llm.folders import open_folder

# Columns and the record headers they come from. `payload_length` and `payload` come from the block.
HEADERS = {
    "record_id": "WARC-Record-ID",
    "record_type": "WARC-Type",
    "date": "WARC-Date",
    "target_uri": "WARC-Target-URI",
    "refers_to": "WARC-Refers-To",
    "payload_digest": "WARC-Payload-Digest",
}
SCHEMA = ", ".join(f"{name} string" for name in HEADERS) + ", payload_length bigint, payload binary"

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
PARTITION_BYTES = 32 << 20
BATCH_BYTES = 8 << 20


def _one_line(value: str) -> str:
    return re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", value)


def _headers(file) -> dict[str, str]:
    """Header lines up to the empty one, by lower-case name."""
    found = {}
    while (line := file.readline()) not in (b"\r\n", b"\n", b""):
        name, colon, value = line.decode("utf-8", "replace").partition(":")
        if colon:
            found[name.strip().lower()] = value.strip()
    return found


def _hex_digest(value: str | None) -> str | None:
    """A SHA-1 digest as bare lower-case hex; other digests as they are."""
    if value and value.lower().startswith("sha1:"):
        value = value[5:]
        return base64.b32decode(value.upper()).hex() if len(value) == 32 else value.lower()
    return value


def read_records(file, columns: list[str], wanted=lambda record: True) -> Iterator[dict]:
    """The records of an open archive as dicts of `columns`; `wanted` judges by the header columns."""
    while line := file.readline():
        if not line.startswith(b"WARC/"):
            continue
        headers = _headers(file)
        left = int(headers["content-length"])
        record = {column: headers.get(name.lower()) for column, name in HEADERS.items()}
        record["record_id"] = (record["record_id"] or "").strip("<>") or None
        record["refers_to"] = (record["refers_to"] or "").strip("<>") or None
        record["payload_digest"] = _hex_digest(record["payload_digest"])
        if wanted(record):
            if "msgtype=response" in headers.get("content-type", "").replace(" ", ""):
                begin = file.tell()
                file.readline()
                length = _headers(file).get("content-length")
                left -= file.tell() - begin
                record["payload_length"] = int(length) if length else left
            else:
                record["payload_length"] = left
            if "payload" in columns:
                record["payload"] = file.read(left)
                left = 0
            yield {column: record[column] for column in columns}
        file.seek(left, 1)


@dataclass
class _Files(InputPartition):
    paths: list[str]


class _Reader(DataSourceReader):
    def __init__(self, folder: str, schema: StructType):
        self.folder, self.schema = folder, schema
        self.tests: list[tuple[str, set | None]] = []

    def pushFilters(self, filters: list[Filter]) -> Iterable[Filter]:
        for test in filters:
            column = test.attribute[0] if len(getattr(test, "attribute", ())) == 1 else None
            if column in HEADERS and isinstance(test, (EqualTo, In)):
                values = test.value if isinstance(test, In) else [test.value]
                self.tests.append((column, {v for v in values if v is not None}))
            elif column in HEADERS and isinstance(test, IsNotNull):
                self.tests.append((column, None))
            else:
                yield test

    def partitions(self) -> list[InputPartition]:
        system, path = open_folder(self.folder)
        files = {f.base_name: f for f in system.get_file_info(fs.FileSelector(path)) if f.is_file}
        lists = [name for name in files if re.fullmatch(r"_written-.*\.json", name)]
        if lists:  # archives of this data source: only those of finished writes
            names = [n for name in lists for n in json.loads(system.open_input_file(f"{path}/{name}").read())]
        else:
            names = [name for name in files if re.search(r"\.warc(\.gz)?$", name)]
        parts, size = [[]], 0
        for name in sorted(names):
            if parts[-1] and size + files[name].size > PARTITION_BYTES:
                parts.append([])
                size = 0
            parts[-1].append(name)
            size += files[name].size
        return [_Files(paths) for paths in parts]

    def read(self, partition: _Files) -> Iterator[pa.RecordBatch]:
        system, path = open_folder(self.folder)
        schema, columns = to_arrow_schema(self.schema), self.schema.names
        wanted = lambda r: all(r[c] is not None if v is None else r[c] in v for c, v in self.tests)
        rows, size = [], 0
        for name in partition.paths:
            with system.open_input_file(f"{path}/{name}") as raw:
                file = io.BufferedReader(raw, 1 << 20)
                for record in read_records(gzip.open(file) if name.endswith(".gz") else file, columns, wanted):
                    rows.append(record)
                    size += len(record.get("payload") or b"") + 500
                    if size > BATCH_BYTES:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows, size = [], 0
        yield pa.RecordBatch.from_pylist(rows, schema)


def record_bytes(row) -> bytes:
    """An HTTP response record, or a revisit record if the payload is null."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {row.payload_length}\r\n\r\n"
    block = http.encode() + bytes(row.payload or b"")
    headers = {
        "WARC-Type": row.record_type,
        "WARC-Record-ID": row.record_id and f"<{_one_line(row.record_id)}>",
        "WARC-Date": row.date,
        "WARC-Target-URI": row.target_uri and _one_line(row.target_uri),
        "WARC-Payload-Digest": f"sha1:{base64.b32encode(bytes.fromhex(row.payload_digest)).decode()}",
        "WARC-Refers-To": row.refers_to and f"<{_one_line(row.refers_to)}>",
        "WARC-Profile": REVISIT_PROFILE if row.record_type == "revisit" else None,
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": str(len(block)),
    }
    lines = "".join(f"{name}: {value}\r\n" for name, value in headers.items() if value)
    return f"WARC/1.1\r\n{lines}\r\n".encode() + block + b"\r\n\r\n"


@dataclass
class _Written(WriterCommitMessage):
    name: str


class _Writer(DataSourceWriter):
    def __init__(self, folder: str, compress: bool):
        self.folder, self.compress = folder, compress

    def write(self, iterator: Iterator) -> WriterCommitMessage:
        system, path = open_folder(self.folder)
        system.create_dir(path, recursive=True)
        name = f"{uuid.uuid4().hex}.warc" + ".gz" * self.compress
        with system.open_output_stream(f"{path}/{name}", compression=None) as out:
            for row in iterator:
                record = record_bytes(row)
                out.write(gzip.compress(record) if self.compress else record)
        return _Written(name)

    def commit(self, messages: list[WriterCommitMessage | None]) -> None:
        system, path = open_folder(self.folder)
        system.create_dir(path, recursive=True)
        with system.open_output_stream(f"{path}/_written-{uuid.uuid4().hex}.json") as out:
            out.write(json.dumps([m.name for m in messages if m]).encode())


class WarcDataSource(DataSource):
    """`spark.read.format("warc").load(folder)`; a schema with fewer columns reads less."""

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return SCHEMA

    def reader(self, schema: StructType) -> DataSourceReader:
        return _Reader(self.options["path"], schema)

    def writer(self, schema: StructType, overwrite: bool) -> DataSourceWriter:
        if overwrite:
            raise ValueError("archives are only added to a folder, never replaced")
        return _Writer(self.options["path"], self.options.get("compression") == "gzip")


def register_warc(spark: SparkSession) -> None:
    """Make the format "warc" known to the session and let it take filters."""
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(WarcDataSource)


def write_warc(
    pages: DataFrame,
    folder: str,
    *,
    key: str = "page_id",
    url: str = "url",
    payload: str = "html",
    date: str = "1970-01-01T00:00:00Z",
    least_revisit_bytes: int = 1000,
    compression: str = "gzip",
) -> None:
    """Add a record per page to the archives in `folder`, with the id `urn:page:<key>`.

    The payload is the page's text in UTF-8 (null: empty). Of pages with equal
    payloads of at least `least_revisit_bytes`, the one with the largest key is
    written as a response and the others as revisits that refer to it. Pages
    without a key have no record id; they are responses if no equal page has one.
    Repeated rows of a response are written again as responses.
    """
    register_warc(pages.sparkSession)
    data = F.encode(F.coalesce(F.col(payload), F.lit("")), "UTF-8")
    rows = pages.select(F.col(key).alias("key"), F.col(url).alias("target_uri"), data.alias("payload"))
    rows = rows.withColumn("payload_digest", F.sha1("payload")).withColumn("payload_length", F.octet_length("payload"))
    # Only payloads that occur again are looked up; each is one row, whatever the number of copies.
    again = (
        rows.where(F.col("payload_length") >= least_revisit_bytes)
        .groupBy("payload_digest")
        .agg(F.max("key").alias("original"), F.count("*").alias("n"))
        .where("n > 1")
        .select("payload_digest", "original")
    )
    revisits = ~F.col("original").eqNullSafe(F.col("key")) & F.col("original").isNotNull()
    name = lambda column: F.concat(F.lit("urn:page:"), F.col(column).cast("string"))
    (
        rows.join(again, "payload_digest", "left")
        .select(
            name("key").alias("record_id"),
            F.when(revisits, "revisit").otherwise("response").alias("record_type"),
            F.lit(date).alias("date"),
            F.col("target_uri").cast("string").alias("target_uri"),
            F.when(revisits, name("original")).alias("refers_to"),
            "payload_digest",
            F.col("payload_length").cast("bigint").alias("payload_length"),
            F.when(~revisits, F.col("payload")).alias("payload"),
        )
        .write.format("warc").option("compression", compression).mode("append").save(folder)
    )


def read_warc(spark: SparkSession, folder: str, schema: str = SCHEMA) -> DataFrame:
    """The records of the archives in `folder`, with the columns of `schema` (some of SCHEMA)."""
    register_warc(spark)
    return spark.read.format("warc").schema(schema).load(folder)
