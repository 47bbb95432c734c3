"""Archive crawled pages as WARC records in ZIP packages, and read them back.

A package holds ``archive/data.warc.gz``, with every record compressed on its
own, and ``indexes/index.jsonl``, with the place of every record. Both are
stored as they are, so that a record is read with one range request.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import json
import uuid
import zipfile
from datetime import datetime, timezone
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.llm.scratch import Scratch
from encore.llm.zip_ranges import data_start, members, read_range
from encore.sources.tables import load

DATA, INDEX = "archive/data.warc.gz", "indexes/index.jsonl"
#: Records in a package; a task with more writes several.
PACKAGE_RECORDS = 100_000
#: Later copies of a payload of at least this many bytes refer to one record.
SMALLEST_SHARED = 0

#: Packed bytes that a reading task takes, and those that stay together. Small archives are cut finer, for all cores.
TASK_BYTES, SLICE_BYTES = 64 << 20, 1 << 20

_HTTP = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _urn(page_id: int | None) -> str:
    return f"<urn:x-page:{'' if page_id is None else page_id}>"


def _page(urn: str | None) -> int | None:
    text = (urn or "").removesuffix(">").rpartition(":")[2]
    return int(text) if text else None


def warc_record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """One record; with ``refers_to`` a revisit, which leaves the payload out."""
    revisit = refers_to is not None
    block = _HTTP if revisit else _HTTP + payload
    head = {"WARC-Type": "revisit" if revisit else "response", "WARC-Record-ID": _urn(page_id), "WARC-Date": date,
            "WARC-Target-URI": None if url is None else quote(url, safe="%/:=&?~#+!$,;'@()*[]"),
            "WARC-Payload-Digest": f"sha1:{payload_digest(payload)}", "WARC-Profile": _PROFILE if revisit else None,
            "WARC-Refers-To": _urn(refers_to) if revisit else None,
            "Content-Type": "application/http; msgtype=response", "Content-Length": str(len(block))}
    lines = "".join(f"{name}: {value}\r\n" for name, value in head.items() if value is not None)
    return f"WARC/1.1\r\n{lines}\r\n".encode() + block + b"\r\n\r\n"


def parse_record(record: bytes) -> tuple[dict[str, str], bytes]:
    """A record's named fields and its payload."""
    head, _, rest = record.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    block = rest[:int(fields["Content-Length"])]
    return fields, block.partition(b"\r\n\r\n")[2]


def write_packages(pages: DataFrame, folder: str, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """Write a record for every page into ZIP packages in ``folder``, which all
    executors share. Returns ``package`` (its path) and ``records``.

    Of the pages with equal payloads, the one with the largest id is a
    response and the others revisit it. Rows that repeat both id and payload
    are all of the same kind. A null page has an empty payload. A task that is
    run again writes new packages; those of the lost run are not in the result.
    """
    payload = F.coalesce(F.encode(F.col(html_col), "UTF-8"), F.lit(b""))
    rows = pages.select(F.col(id_col).cast("long").alias("page_id"), F.col(url_col).alias("url"), payload.alias("payload"))
    rows = rows.withColumn("hash", F.unhex(F.sha1("payload")))
    scratch = Scratch(pages.sparkSession, "write_packages")
    hashes = scratch.save(rows.select("page_id", "hash", F.length("payload").alias("bytes")), "hashes")
    newest = hashes.where(F.col("bytes") >= SMALLEST_SHARED).groupBy("hash").agg(F.max("page_id").alias("refers_to"), F.count("*").alias("n")).where("n > 1")
    revisits = scratch.save(hashes.join(newest, "hash").where("page_id <> refers_to").select("page_id", "hash", "refers_to").distinct(), "revisits")
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(batches):
        rows = (row for batch in batches for row in zip(*(batch[c] for c in ("page_id", "url", "payload", "refers_to"))))
        row = next(rows, None)
        while row is not None:
            package = f"{folder}/{uuid.uuid4().hex}.zip"
            system, path = fs.FileSystem.from_uri(package)
            system.create_dir(path.rpartition("/")[0])
            index, at = [], 0
            with system.open_output_stream(path) as out, zipfile.ZipFile(out, "w") as packed:
                with packed.open(DATA, "w", force_zip64=True) as data:
                    while row is not None and len(index) < PACKAGE_RECORDS:
                        page_id, url, payload, refers_to = (v.as_py() for v in row)
                        record = gzip.compress(warc_record(page_id, url, payload, refers_to, date), 3, mtime=0)
                        data.write(record)
                        index.append({"id": page_id, "offset": at, "length": len(record)})
                        at += len(record)
                        row = next(rows, None)
                packed.writestr(INDEX, "\n".join(map(json.dumps, index)))
            yield pa.RecordBatch.from_pydict({"package": [package], "records": pa.array([len(index)], pa.int64())})

    return scratch.save(rows.join(revisits, ["page_id", "hash"], "left").select("page_id", "url", "payload", "refers_to")
                        .mapInArrow(write, "package string, records long"), "packages")


def read_packages(packages: DataFrame) -> DataFrame:
    """Read all records of the packages named in the column ``package``:
    ``page_id``, ``url``, ``record_type``, ``payload_digest`` as recorded,
    ``refers_to`` and ``payload`` (empty for revisits). A response whose
    payload doesn't match its digest is an error."""
    def places(batches):
        for batch in batches:
            for package in batch["package"].to_pylist():
                system, path = fs.FileSystem.from_uri(package)
                with system.open_input_file(path) as file:
                    held = members(file)
                    start = data_start(file, held[DATA])
                    lines = read_range(file, data_start(file, held[INDEX]), held[INDEX].size).splitlines()
                found = [json.loads(line) for line in lines]
                yield pa.RecordBatch.from_pydict({"package": [package] * len(found), "start": pa.array([start + f["offset"] for f in found], pa.int64()),
                                                  "length": pa.array([f["length"] for f in found], pa.int64())})

    def read(batches):
        opened, name = None, None
        for batch in batches:
            rows = []
            for package, start, length in zip(*(batch[c].to_pylist() for c in ("package", "start", "length"))):
                if package != name:
                    if opened:
                        opened.close()
                    system, path = fs.FileSystem.from_uri(package)
                    opened, name = system.open_input_file(path), package
                fields, payload = parse_record(gzip.decompress(read_range(opened, start, length)))
                digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
                if fields["WARC-Type"] == "response" and payload_digest(payload) != digest:
                    raise ValueError(f"damaged record at {start} in {package}")
                rows.append((_page(fields["WARC-Record-ID"]), fields.get("WARC-Target-URI"), fields["WARC-Type"], digest, _page(fields.get("WARC-Refers-To")), payload))
            kinds = (pa.int64(), pa.string(), pa.string(), pa.string(), pa.int64(), pa.binary())
            yield pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], k) for i, k in enumerate(kinds)],
                                             ["page_id", "url", "record_type", "payload_digest", "refers_to", "payload"])
        if opened:
            opened.close()

    spark = packages.sparkSession
    records = Scratch(spark, "read_packages").save(packages.select("package").mapInArrow(places, "package string, start long, length long"), "places")
    total = records.agg(F.sum("length")).first()[0] or 0
    # Stated, or Spark would join the tasks by the size of the places instead of what they read.
    tasks = max(1, -(-total // TASK_BYTES), min(spark.sparkContext.defaultParallelism, -(-total // SLICE_BYTES)))
    return (records.repartition(tasks, "package", F.expr(f"start div {SLICE_BYTES}")).sortWithinPartitions("package", "start")
            .mapInArrow(read, "page_id long, url string, record_type string, payload_digest string, refers_to long, payload binary"))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all crawled pages and report what the archives hold of each:
    revisits take their size from the response that they refer to."""
    scratch = Scratch(spark, "archived_pages")
    packages = write_packages(load(spark, data_dir, "pages"), scratch.path("packages"))
    records = scratch.save(read_packages(packages).withColumn("payload_bytes", F.length("payload").cast("long")).drop("payload", "url"), "records")
    sizes = (records.where("record_type = 'response'").groupBy(F.col("page_id").alias("refers_to"), "payload_digest").agg(F.max("payload_bytes").alias("full"))
             .join(records.where("refers_to is not null").select("refers_to", "payload_digest").distinct(), ["refers_to", "payload_digest"], "left_semi"))
    return (records.join(sizes, ["refers_to", "payload_digest"], "left")
            .select("page_id", F.coalesce("full", "payload_bytes").alias("payload_bytes"), "payload_digest", "record_type", "refers_to"))
