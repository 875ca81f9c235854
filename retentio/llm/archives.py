"""Web pages in WARC archives compressed with Zstandard, written and read back.

An archive starts with a skippable frame that holds a dictionary, where one could be trained.
Each record is a frame of its own. A page whose payload another page also has is stored as a
``revisit`` of that page's ``response``.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Callable, Iterator
from datetime import datetime, timezone

import pyarrow as pa
import pyarrow.fs
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retentio.session import work_dir

#: Payloads from this size on are stored once.
LEAST_SHARED_BYTES = 1000
#: An archive is closed once it holds this many compressed bytes.
ARCHIVE_BYTES = 8 << 20
#: The dictionary and the payload bytes it is trained on.
DICTIONARY_BYTES, TRAINING_BYTES = 64 << 10, 4 << 20

_DICTIONARY_FRAME = 0x184D2A5D
_SKIPPABLE = range(0x184D2A50, 0x184D2A60)
_ZSTD_MAGIC = b"\x28\xb5\x2f\xfd"
_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

RECORDS = (
    "archive string, record_type string, record_id string, target_uri string, refers_to string, "
    "payload_digest string, payload_bytes long, payload binary, problem string"
)


def record(record_id: str, uri: str, payload: bytes, date: str, original: str | None = None) -> bytes:
    """A WARC response, or a revisit of the record ``original`` without the payload itself."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if original else http + payload
    headers = [
        "WARC/1.1",
        f"WARC-Type: {'revisit' if original else 'response'}",
        f"WARC-Record-ID: <{record_id}>",
        f"WARC-Target-URI: {''.join(c if c > ' ' else '%%%02X' % ord(c) for c in uri)}",
        f"WARC-Date: {date}",
        f"WARC-Payload-Digest: sha1:{hashlib.sha1(payload).hexdigest()}",
        *([f"WARC-Refers-To: <{original}>", f"WARC-Profile: {_PROFILE}"] if original else []),
        "Content-Type: application/http; msgtype=response",
        f"Content-Length: {len(block)}",
    ]
    return "\r\n".join(headers).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def _dictionary(samples: list[bytes]) -> zstandard.ZstdCompressionDict | None:
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, samples)
    except (zstandard.ZstdError, ValueError):  # too few or too small samples
        return None


def _writer(folder: str, date: str) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, base = pyarrow.fs.FileSystem.from_uri(folder if "://" in folder or folder.startswith("file:") else "file://" + folder)
        names: list[str] = []
        waiting: list[bytes] = []

        def close() -> None:
            """Write what is waiting as one archive, under its name only once it is whole."""
            if not waiting:
                return
            trained, size = [], 0
            for one in waiting:
                if size < TRAINING_BYTES:
                    trained.append(one)
                    size += len(one)
            dictionary = _dictionary(trained)
            packer = zstandard.ZstdCompressor(level=3, dict_data=dictionary, write_checksum=True)
            name = f"{base}/pages-{TaskContext.get().partitionId():06d}-{len(names):04d}.warc.zst"
            with files.open_output_stream(part := f"{name}.{uuid.uuid4().hex}") as out:
                if dictionary:
                    held = zstandard.ZstdCompressor(level=19).compress(dictionary.as_bytes())
                    out.write(_DICTIONARY_FRAME.to_bytes(4, "little") + len(held).to_bytes(4, "little") + held)
                for one in waiting:
                    out.write(packer.compress(one))
            files.move(part, name)
            names.append(name)
            waiting.clear()

        size = 0
        for batch in batches:
            for row in batch.to_pylist():
                waiting.append(record(row["record_id"], row["uri"], row["payload"].encode(), date, row["original"]))
                size += len(waiting[-1])
                if size >= 4 * ARCHIVE_BYTES:
                    close()
                    size = 0
        close()
        yield pa.RecordBatch.from_arrays([pa.array(names, pa.string())], names=["archive"])

    return write


def write_archives(pages: DataFrame, folder: str, page_id: str = "page_id", url: str = "url", html: str = "html", date: str | None = None) -> int:
    """Store every page in archives in ``folder`` (shared by all executors); returns their number.

    Of pages with equal payloads of at least ``LEAST_SHARED_BYTES`` bytes, that with the largest
    id is the response. A null text is an empty payload, a null address an empty one. Record ids
    are ``urn:page:`` and the page id, so a repeated id gives records of the same id.
    """
    date = date or datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    payload = F.coalesce(F.col(html), F.lit(""))
    rows = pages.select(F.col(page_id).alias("id"), F.coalesce(F.col(url), F.lit("")).alias("uri"), payload.alias("payload"))
    rows = rows.withColumn("digest", F.when(F.octet_length("payload") >= LEAST_SHARED_BYTES, F.sha2("payload", 256)))
    shared = rows.where("digest is not null").groupBy("digest").agg(F.max("id").alias("response"), F.count("*").alias("n")).where("n > 1")
    name = lambda c: F.concat(F.lit("urn:page:"), F.coalesce(F.col(c).cast("string"), F.lit("")))
    records = rows.join(shared, "digest", "left").select(
        name("id").alias("record_id"), "uri", "payload", F.when(F.col("response") != F.col("id"), name("response")).alias("original")
    )
    # In a fixed order, so that a task run again writes the same archives over the first ones.
    return records.sortWithinPartitions("record_id", "uri").mapInArrow(_writer(folder, date), "archive string").count()


def frames(data: bytes) -> Iterator[bytes]:
    """The records of an archive, one from each frame, decoded with the archive's own dictionary."""
    unpacker, at = zstandard.ZstdDecompressor(), 0
    while at < len(data):
        magic = int.from_bytes(data[at : at + 4], "little")
        if magic in _SKIPPABLE:
            size = int.from_bytes(data[at + 4 : at + 8], "little")
            if magic == _DICTIONARY_FRAME and at == 0:
                held = data[at + 8 : at + 8 + size]
                held = zstandard.ZstdDecompressor().decompress(held) if held[:4] == _ZSTD_MAGIC else held
                unpacker = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(held))
            at += 8 + size
            continue
        frame, parts = unpacker.decompressobj(), []
        while not frame.eof and at < len(data):
            chunk = data[at : at + (64 << 10)]
            parts.append(frame.decompress(chunk))
            at += len(chunk) - len(frame.unused_data)
        if not frame.eof:
            raise ValueError("the archive ends within a record")
        yield b"".join(parts)


def _headers(data: bytes) -> tuple[str, dict[str, str]]:
    first, *lines = data.decode("utf-8", "replace").split("\r\n")
    return first, {key.strip().lower(): value.strip() for key, _, value in (line.partition(":") for line in lines)}


def parse_record(data: bytes) -> dict[str, object]:
    """A record's fields; ``problem`` says what is wrong with it, if anything."""
    head, found, rest = data.partition(b"\r\n\r\n")
    version, headers = _headers(head)
    missing = [h for h in ("warc-type", "warc-record-id", "warc-date", "content-length") if h not in headers]
    if not found or not version.startswith("WARC/") or missing:
        return {"problem": f"not a WARC record or without {', '.join(missing) or 'a header end'}"}
    strip = lambda name: headers[name].strip("<>") if name in headers else None
    out: dict[str, object] = {"record_type": headers["warc-type"], "record_id": strip("warc-record-id"), "target_uri": strip("warc-target-uri")}
    out |= {"refers_to": strip("warc-refers-to"), "payload_digest": headers.get("warc-payload-digest", "").removeprefix("sha1:") or None}
    if not headers["content-length"].isdigit() or rest[int(headers["content-length"]) :] != b"\r\n\r\n":
        return out | {"problem": "the record's length isn't the one in its header"}
    http, _, payload = rest[:-4].partition(b"\r\n\r\n")
    length = _headers(http)[1].get("content-length", "")
    out["payload_bytes"] = int(length) if length.isdigit() else len(payload)
    if out["record_type"] == "response":
        out["payload"] = payload
        if len(payload) != out["payload_bytes"]:
            out["problem"] = "the payload's length isn't the one in its HTTP header"
        elif out["payload_digest"] and hashlib.sha1(payload).hexdigest() != out["payload_digest"]:
            out["problem"] = "the payload doesn't match its digest"
    return out


def _reader(payloads: bool) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    names = [column.split()[0] for column in RECORDS.split(", ")]
    types = [{"long": pa.int64(), "binary": pa.binary()}.get(column.split()[1], pa.string()) for column in RECORDS.split(", ")]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def records(path: str, data: bytes) -> Iterator[dict[str, object]]:
            try:
                for frame in frames(data):
                    found = parse_record(frame)
                    yield {"archive": path} | found | ({} if payloads else {"payload": None})
            except (ValueError, zstandard.ZstdError) as error:
                yield {"archive": path, "problem": f"the archive can't be read further: {error}"}

        def pack(rows: list[dict[str, object]]) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array([r.get(n) for r in rows], t) for n, t in zip(names, types, strict=True)], names=names)

        for batch in batches:
            for path, data in zip(batch.column("path").to_pylist(), batch.column("content"), strict=True):
                rows: list[dict[str, object]] = []
                for row in records(path, data.as_py()):
                    rows.append(row)
                    if len(rows) == 500:
                        yield pack(rows)
                        rows = []
                yield pack(rows)

    return read


def read_archives(spark: SparkSession, folder: str, payloads: bool = True) -> DataFrame:
    """One row per record of the ``.warc.zst`` archives in ``folder``.

    A damaged record keeps the fields that could be read and gets a ``problem``; one in a frame
    that can't be decoded ends its archive with a row that says so.
    """
    held = spark.read.format("binaryFile").option("pathGlobFilter", "*.warc.zst").load(folder)
    return held.select("path", "content").mapInArrow(_reader(payloads), RECORDS)


def page_archives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive all pages and list what the archives hold: payload sizes, digests and revisits."""
    folder = work_dir(spark, "archives")
    write_archives(spark.read.parquet(f"{tables_dir}/pages.parquet"), folder)
    number = lambda c: F.regexp_extract(c, r"(-?\d+)$", 1).try_cast("long")
    return read_archives(spark, folder, payloads=False).select(
        number("record_id").alias("page_id"),
        "payload_bytes",
        "payload_digest",
        "record_type",
        number("refers_to").alias("refers_to"),
        "target_uri",
        "problem",
    )
