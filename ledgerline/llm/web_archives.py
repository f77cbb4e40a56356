"""Web archives: pages as WARC records in Zstandard frames, written and read back.

An archive starts with a skippable frame that holds the dictionary for the frames
behind it; every record is a frame of its own. Pages with equal payloads are stored
once: the one with the largest id is a ``response``, the others are ``revisit``
records that refer to it and hold no payload.

Spark's own text writer writes the archives, so they can go to any store that Spark
writes to, and a lost task leaves nothing behind. What it puts between rows is an
empty skippable frame, which every Zstandard reader passes over. It names the files
``part-*.txt``; readers go by their content.
"""

from __future__ import annotations

import base64
import datetime as dt
import hashlib
import re
import uuid
from collections.abc import Iterator

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.session import shared_root

FRAME = 0xFD2FB528
DICTIONARY_FRAME = 0x184D2A5D
EMPTY_FRAME = "P*M\x18\0\0\0\0"  # a skippable frame of no bytes
RECORD_URI = "urn:page:"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
REQUIRED = ("warc-record-id", "warc-type", "warc-date", "content-length")

#: A dictionary is trained on the first bytes of so many pages at most.
SAMPLE_PAGES, SAMPLE_BYTES, DICTIONARY_BYTES = 1000, 8192, 1 << 16
READ_BYTES = 1 << 15
BATCH_BYTES = 1 << 23

#: Columns of the records that are read back.
RECORDS = {"archive": "string", "frame_at": "bigint", "record_id": "string", "record_type": "string", "uri": "string",
           "refers_to": "string", "payload_digest": "string", "payload_bytes": "bigint", "payload": "binary",
           "problem": "string"}
_ARROW = pa.schema([(name, {"string": pa.string(), "bigint": pa.int64(), "binary": pa.binary()}[kind])
                    for name, kind in RECORDS.items()])


def is_skippable(magic: int) -> bool:
    return magic >> 4 == DICTIONARY_FRAME >> 4


def number(data: memoryview) -> int:
    return int.from_bytes(data[:4], "little")


def sha1_text(data: bytes) -> str:
    return "sha1:" + base64.b32encode(data).decode()


def train_dictionary(pages: DataFrame, id_col: str = "page_id", payload_col: str = "html") -> bytes:
    """A compression dictionary for pages like these, from at most SAMPLE_PAGES of
    them, chosen by a hash of their ids. Empty if they are too few to learn from."""
    chance = F.xxhash64(id_col)
    last = pages.select(chance.alias("chance")).orderBy("chance").limit(SAMPLE_PAGES).agg(F.max("chance")).first()[0]
    head = F.substring(F.col(payload_col).cast("binary"), 1, SAMPLE_BYTES).alias("head")
    some = pages.where(chance <= F.lit(last)).select(head).where("length(head) > 0").limit(SAMPLE_PAGES)
    samples = [bytes(r.head) for r in some.collect()]
    try:
        return zstandard.train_dictionary(min(DICTIONARY_BYTES, sum(map(len, samples)) // 8), samples).as_bytes()
    except (zstandard.ZstdError, ValueError):
        return b""


def record(page_id: str | None, url: str | None, size: int, digest: bytes, payload: bytes | None,
           refers_to: str | None, date: str) -> bytes:
    """One WARC record; without a payload it revisits the page ``refers_to``."""
    block = (f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {size}\r\n\r\n".encode()
             + (payload or b""))
    fields = [("WARC-Type", "response" if refers_to is None else "revisit"),
              ("WARC-Record-ID", f"<{RECORD_URI}{'' if page_id is None else page_id}>"), ("WARC-Date", date),
              ("WARC-Payload-Digest", sha1_text(digest)),
              ("WARC-Block-Digest", sha1_text(hashlib.sha1(block).digest())),
              ("Content-Type", "application/http; msgtype=response"), ("Content-Length", str(len(block)))]
    if url is not None:
        # Blanks and control characters would break the header.
        fields.insert(2, ("WARC-Target-URI", re.sub(r"[\x00-\x20\x7f]", lambda found: f"%{ord(found[0]):02X}", url)))
    if refers_to is not None:
        fields[-1:-1] = [("WARC-Profile", REVISIT_PROFILE), ("WARC-Refers-To", f"<{RECORD_URI}{refers_to}>")]
    head = "WARC/1.1\r\n" + "".join(f"{name}: {value}\r\n" for name, value in fields) + "\r\n"
    return head.encode() + block + b"\r\n\r\n"


def _write(dictionary: bytes, date: str):
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compressor = zstandard.ZstdCompressor(write_checksum=True, **(
            {"dict_data": zstandard.ZstdCompressionDict(dictionary)} if dictionary else {}))
        frames = []
        if dictionary:
            packed = zstandard.ZstdCompressor().compress(dictionary)
            frames.append(DICTIONARY_FRAME.to_bytes(4, "little") + len(packed).to_bytes(4, "little") + packed)
        for batch in batches:
            for i in range(batch.num_rows):
                frames.append(compressor.compress(record(*[c[i].as_py() for c in batch.columns], date)))
            yield pa.RecordBatch.from_arrays([pa.array(frames, pa.binary())], names=["frame"])
            frames = []
    return write


def write_archives(pages: DataFrame, folder: str, dictionary: bytes | None = None, id_col: str = "page_id",
                   url_col: str = "url", payload_col: str = "html", date: dt.datetime | None = None) -> None:
    """Writes a record for every row of ``pages`` to new archives in ``folder``, one
    archive per task. ``dictionary`` is trained on the pages if not given; ``date``
    is when they were fetched, by default now.

    A NULL payload is empty, and empty payloads are equal to each other. A NULL URL
    is left out; a NULL id gives a record without a number. Where rows with the largest
    id of equal payloads repeat, each of them is a response. Other columns are not
    read. An empty table gives archives without records.
    """
    spark = pages.sparkSession
    dictionary = train_dictionary(pages, id_col, payload_col) if dictionary is None else dictionary
    date = (date or dt.datetime.now(dt.timezone.utc)).strftime("%Y-%m-%dT%H:%M:%SZ")
    payload = F.coalesce(F.col(payload_col).cast("binary"), F.lit(b""))
    rows = pages.select(F.col(id_col).alias("id"), F.col(url_col).alias("url"), payload.alias("payload"),
                        F.unhex(F.sha1(payload)).alias("digest"))
    # Written, so that its size is known when it is joined: few repeats are sent to
    # the pages, and only many make the pages travel.
    repeats = f"{shared_root(spark)}/repeated-pages-{uuid.uuid4().hex}"
    rows.groupBy("digest").agg(F.max("id").alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1").drop("n").write.parquet(repeats)
    rows = rows.join(spark.read.parquet(repeats), "digest", "left").withColumn(
        "refers_to", F.when(F.col("first") > F.col("id"), F.col("first").cast("string")))
    rows.select(F.col("id").cast("string"), "url", F.octet_length("payload"), "digest",
                F.when(F.col("refers_to").isNull(), F.col("payload")), "refers_to").mapInArrow(
        _write(dictionary, date), "frame binary").select(F.col("frame").cast("string")).write.option(
        "lineSep", EMPTY_FRAME).text(folder)


def leading_dictionary(archive: memoryview) -> zstandard.ZstdCompressionDict | None:
    """The dictionary in the archive's first frame, which may be compressed itself."""
    if len(archive) < 8 or number(archive) != DICTIONARY_FRAME:
        return None
    data = bytes(archive[8:8 + number(archive[4:])])
    if number(memoryview(data)) == FRAME:
        data = zstandard.ZstdDecompressor().decompressobj().decompress(data)
    return zstandard.ZstdCompressionDict(data)


def decode_frame(decompressor: zstandard.ZstdDecompressor, archive: memoryview, at: int) -> tuple[bytes, int]:
    """The content of the frame at ``at`` and where the next one starts."""
    frame, parts = decompressor.decompressobj(), []
    while not frame.eof:
        piece = archive[at:at + READ_BYTES]
        if not len(piece):
            raise ValueError("the frame is cut off")
        parts.append(frame.decompress(piece))
        at += len(piece)
    return b"".join(parts), at - len(frame.unused_data)


def parse(data: bytes) -> dict:
    """A record's fields and payload; raises a ValueError where headers or lengths
    are wrong."""
    head, found, rest = data.partition(b"\r\n\r\n")
    version, *lines = head.decode("utf-8").split("\r\n")
    if not found or version not in ("WARC/1.0", "WARC/1.1"):
        raise ValueError("the record doesn't start with a WARC header")
    fields = {}
    for line in lines:
        name, colon, value = line.partition(":")
        if not colon:
            raise ValueError(f"a header line without a colon: {line[:80]!r}")
        fields[name.strip().lower()] = value.strip()
    missing = [name for name in REQUIRED if name not in fields]
    if missing:
        raise ValueError(f"header fields are missing: {', '.join(missing)}")
    if not fields["content-length"].isdigit():
        raise ValueError("Content-Length is not a number")
    size = int(fields["content-length"])
    if len(rest) != size + 4 or rest[size:] != b"\r\n\r\n":
        raise ValueError(f"Content-Length says {size} bytes, the record has {len(rest) - 4}")
    payload, length = rest[:size], size
    if fields.get("content-type", "").startswith("application/http"):
        http, _, payload = payload.partition(b"\r\n\r\n")
        said = [line.split(b":")[1].strip() for line in http.split(b"\r\n") if line.lower().startswith(b"content-length:")]
        length = int(said[0]) if said and said[0].isdigit() else len(payload)
    whole = fields["warc-type"] != "revisit"
    if whole and length != len(payload):
        raise ValueError(f"the payload should have {length} bytes and has {len(payload)}")
    digest = fields.get("warc-payload-digest", "")
    if whole and digest.startswith("sha1:") and digest != sha1_text(hashlib.sha1(payload).digest()):
        raise ValueError("the payload differs from its digest")
    bare = lambda name: fields[name].strip("<>") if name in fields else None
    return {"record_id": bare("warc-record-id"), "record_type": fields["warc-type"], "uri": bare("warc-target-uri"),
            "refers_to": bare("warc-refers-to"), "payload_digest": digest.removeprefix("sha1:") or None,
            "payload_bytes": length, "payload": payload if whole else None}


def read_archive(archive: memoryview) -> Iterator[dict]:
    """Every record of an archive, or the ``problem`` of a frame that holds none. After
    a frame that can't be decoded, reading goes on where the next one starts."""
    dictionary = leading_dictionary(archive)
    decompressor = zstandard.ZstdDecompressor(**({"dict_data": dictionary} if dictionary else {}))
    at = 0
    while at < len(archive):
        if len(archive) - at >= 8 and is_skippable(number(archive[at:])):
            at += 8 + number(archive[at + 4:])
            continue
        start = at
        try:
            data, at = decode_frame(decompressor, archive, at)
            yield {"frame_at": start, **parse(data)}
        except (zstandard.ZstdError, ValueError) as e:
            if at == start:
                next_frame = bytes(archive[at + 1:]).find(FRAME.to_bytes(4, "little"))
                at = len(archive) if next_frame < 0 else at + 1 + next_frame
            yield {"frame_at": start, "problem": str(e)}


def _read(with_payload: bool, strict: bool):
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, size = [], 0
        for batch in batches:
            for path, content in zip(batch.column(0), batch.column(1)):
                buffer = content.as_buffer()
                for row in read_archive(memoryview(buffer) if buffer is not None else memoryview(b"")):
                    if strict and "problem" in row:
                        raise ValueError(f"{path}, byte {row['frame_at']}: {row['problem']}")
                    row["archive"] = path.as_py()
                    row["payload"] = row.get("payload") if with_payload else None
                    rows.append(row)
                    size += 500 + len(row["payload"] or b"")
                    if size > BATCH_BYTES:
                        yield pa.RecordBatch.from_pylist(rows, _ARROW)
                        rows, size = [], 0
        yield pa.RecordBatch.from_pylist(rows, _ARROW)
    return read


def read_archives(spark: SparkSession, folder: str, with_payload: bool = True, strict: bool = True) -> DataFrame:
    """The records of all archives in ``folder``, with the columns of RECORDS. Each
    frame is decoded by itself with its archive's dictionary; header, lengths and
    payload digest are checked. With ``strict`` the first faulty record ends the job,
    otherwise it is a row with its ``problem``.

    ``payload_bytes`` and ``payload_digest`` are those of the full payload for revisits
    too, whose payload is NULL. An archive is read by one task and held in its memory:
    Spark reads files of up to 2 GB this way. Empty files have no records.
    """
    return spark.read.format("binaryFile").load(folder).select("path", "content").mapInArrow(
        _read(with_payload, strict), ", ".join(f"{name} {kind}" for name, kind in RECORDS.items()))


def with_revisited(records: DataFrame) -> DataFrame:
    """``records`` with the payload of the response that each revisit refers to."""
    full = records.where("record_type = 'response'").select(
        F.col("record_id").alias("_first"), F.col("payload").alias("_payload"))
    again = records.where("record_type = 'revisit'").join(full, F.col("refers_to") == F.col("_first"), "left")
    return records.where("record_type <> 'revisit'").unionByName(
        again.withColumn("payload", F.col("_payload")).select(records.columns))


def page_number(uri: str):
    """The page id in a record's URI, NULL without one."""
    return F.expr(f"try_cast(substring({uri}, {len(RECORD_URI) + 1}) as bigint)")
