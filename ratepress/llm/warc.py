"""WARC archives: a writer through Spark's own files and a salvaging reader.

The writer makes one gzip member per record, as crawlers do.  Pages whose
payload another page already has become revisit records without a payload.

The reader verifies each member's checksum, each record's length and each
payload's digest.  After a failed check it looks for the next valid gzip
member, or the next version line in plain archives, goes on from there, and
reports the bytes in between as a quarantined gap.
"""

import base64
import gzip
import hashlib
import re
import zlib

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratepress.llm.common import read_table
from ratepress.session import materialize, run_dir

MEMBER = b"\x1f\x8b\x08"
VERSION = re.compile(rb"WARC/1\.[01]\r?\n")
# A gzip member of nothing.  It ends in a zero byte, as do members of less than 16 MiB of data.
NOTHING = gzip.compress(b"", mtime=0)

RECORDS = ("archive string, begin long, end long, fault string, record_id string, record_type string, url string, "
           "refers_to string, payload_digest string, payload_bytes long, payload binary")


def digest(payload: bytes) -> str:
    """Bare upper-case base32 SHA-1."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def agrees(told: str, payload: bytes) -> bool:
    """Whether a digest label is the payload's, in hexadecimal, base32 or base64; true if its algorithm is unknown."""
    label, colon, value = told.rpartition(":")
    name = label.lower().replace("-", "") if colon else "sha1"
    if name not in ("md5", "sha1", "sha224", "sha256", "sha384", "sha512"):
        return True
    raw, value = hashlib.new(name, payload, usedforsecurity=False).digest(), value.strip().rstrip("=")
    return (value.upper() == base64.b32encode(raw).decode().rstrip("=") or value.lower() == raw.hex()
            or value == base64.b64encode(raw).decode().rstrip("="))


def record(record_id: str, url: str, payload: bytes, refers_to: str | None) -> bytes:
    """One WARC record of an HTTP response; a revisit keeps the HTTP head only."""
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % len(payload)
    block = http if refers_to is not None else http + payload
    head = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
            f"WARC-Record-ID: <{record_id}>", "WARC-Date: 1970-01-01T00:00:00Z",
            "WARC-Target-URI: " + re.sub(r"[\r\n]+", " ", url), f"WARC-Payload-Digest: sha1:{digest(payload)}",
            "Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}"]
    if refers_to is not None:
        head += [f"WARC-Refers-To: <{refers_to}>",
                 "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
    return "\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def _members(batches):
    for batch in batches:
        out = []
        for x in batch.to_pylist():
            member = gzip.compress(record(x["record_id"], x["url"] or "", (x["html"] or "").encode(), x["refers_to"]),
                                   compresslevel=1, mtime=0)
            # Spark's text writer ends each row with a separator; the zero byte that ends a member serves as one.
            out.append(member[:-1] if member[-1] == 0 else member + NOTHING[:-1])
        yield pa.RecordBatch.from_arrays([pa.array(out, pa.binary())], ["member"])


def write_archives(pages: DataFrame, path: str, least: int = 0, per_file: int = 20_000) -> None:
    """Write pages (page_id, url, html) as gzipped WARC files under `path`, any folder that Spark can write.

    Of pages whose payloads of at least `least` bytes are equal, the one with the
    smallest page_id is a response and the others revisit it; rows that repeat
    that page_id are responses too.  A null html is an empty payload.  A file
    holds at most `per_file` records, and a new file takes the next ones.
    """
    spark = pages.sparkSession
    html = F.coalesce(F.col("html"), F.lit(""))
    known = pages.select("page_id", "url", "html", F.sha1(F.encode(html, "UTF-8")).alias("sha1"))
    sizes = F.octet_length(html)
    first = (known.filter(sizes >= least).groupBy("sha1")
             .agg(F.min("page_id").alias("first_id"), F.count(F.lit(1)).alias("pages")).filter("pages > 1"))
    # Only repeated payloads are looked up: a short list that the planner broadcasts if its size allows.
    first = materialize(first.drop("pages"), spark, "repeated-payloads")
    revisits = (sizes >= least) & F.col("first_id").isNotNull() & ~F.col("page_id").eqNullSafe(F.col("first_id"))
    urn = lambda c: F.concat(F.lit("urn:page:"), F.coalesce(F.col(c).cast("string"), F.lit("")))
    rows = known.join(first, "sha1", "left").select(
        urn("page_id").alias("record_id"), "url", "html", F.when(revisits, urn("first_id")).alias("refers_to"))
    (rows.mapInArrow(_members, "member binary").select(F.col("member").cast("string").alias("value"))
     .write.option("lineSep", "\0").option("maxRecordsPerFile", per_file).text(path))


def parse_record(data: bytes, at: int):
    """The record that starts at `at`: (end, fields), or (None, what is wrong)."""
    version = VERSION.match(data, at)
    if not version:
        return None, "no version line"
    head_end = data.find(b"\r\n\r\n", at)
    if head_end < 0:
        return None, "unended header"
    head = {}
    for line in data[version.end():head_end].decode("utf-8", "replace").split("\r\n"):
        name, colon, value = line.partition(":")
        if colon:
            head[name.strip().lower()] = value.strip()
    length = head.get("content-length", "")
    if not re.fullmatch("[0-9]+", length):
        return None, "no length"
    start, end = head_end + 4, head_end + 4 + int(length)
    if data[end:end + 4] != b"\r\n\r\n":
        return None, "wrong length"
    block, size = data[start:end], None
    payload = block
    if head.get("content-type", "").startswith("application/http"):
        http, _, payload = block.partition(b"\r\n\r\n")
        if found := re.search(rb"(?im)^content-length:\s*([0-9]+)", http):
            size = int(found[1])
    kind, told = head.get("warc-type"), head.get("warc-payload-digest", "")
    if kind == "revisit":
        payload, told = None, told.removeprefix("sha1:")
    elif told and not agrees(told, payload):
        return None, "wrong payload digest"
    else:
        told, size = digest(payload), len(payload)
    bare = lambda name: head[name].strip("<>") if name in head else None
    return end + 4, (bare("warc-record-id"), kind, head.get("warc-target-uri"), bare("warc-refers-to"), told or None,
                     size, payload)


def unzip_member(data: bytes, at: int):
    """The gzip member that starts at `at`: (end, content), or (None, what is wrong)."""
    stream, out, here = zlib.decompressobj(31), [], at
    try:
        while not stream.eof and here < len(data):
            out.append(stream.decompress(data[here:here + 32_768]))
            here += 32_768
    except zlib.error as e:
        return None, str(e)
    return (min(here, len(data)) - len(stream.unused_data), b"".join(out)) if stream.eof else (None, "cut member")


def _records(data: bytes):
    """Yield (begin, end, fault, fields) of a plain run of records; gaps have a fault."""
    at = 0
    while at < len(data):
        end, got = parse_record(data, at)
        if end is None:
            later = VERSION.search(data, at + 1)
            end = later.start() if later else len(data)
            yield at, end, got, None
        else:
            yield at, end, None, got
        at = end


def salvage(data: bytes):
    """Yield (begin, end, fault, fields) for each record and each quarantined gap of an archive.

    Offsets are the archive's.  For records within one gzip member they are the
    member's.  An empty archive yields nothing.
    """
    at, lost, why = 0, None, None
    while at < len(data):
        if data.startswith(MEMBER, at):
            end, got = unzip_member(data, at)
            found = [(at, end, fault, fields) for _, _, fault, fields in _records(got)] if end else []
        elif VERSION.match(data, at):
            end, got = parse_record(data, at)
            found = [(at, end, None, got)]
        else:
            end, got = None, "neither a member nor a version line"
        if end is None:
            lost, why = (at, got) if lost is None else (lost, why)
            later = VERSION.search(data, at + 1)
            places = [p for p in (data.find(MEMBER, at + 1), later.start() if later else -1) if p >= 0]
            at = min(places, default=len(data))
            continue
        if lost is not None:
            yield lost, at, why, None
            lost = None
        yield from found
        at = end
    if lost is not None:
        yield lost, len(data), why, None


def _read(batches):
    names = [x.split()[0] for x in RECORDS.split(", ")]
    schema = pa.schema([(n, {"string": pa.string(), "long": pa.int64(), "binary": pa.binary()}[x.split()[1]])
                        for n, x in zip(names, RECORDS.split(", "))])
    for batch in batches:
        for path, content in zip(batch.column(0).to_pylist(), batch.column(1)):
            rows, held = [], 0
            for begin, end, fault, fields in salvage(content.as_py()):
                rows.append((path, begin, end, fault, *(fields or (None,) * 7)))
                held += len(rows[-1][-1] or b"")
                if held > 1 << 24:
                    yield pa.RecordBatch.from_pylist([dict(zip(names, r)) for r in rows], schema)
                    rows, held = [], 0
            yield pa.RecordBatch.from_pylist([dict(zip(names, r)) for r in rows], schema)


def read_archives(spark, path: str) -> DataFrame:
    """Records and quarantined gaps of the WARC files under `path`, gzipped or plain.

    A record has a null `fault`; a gap has the failed check there and its byte
    range, and nothing else.  A file is held in memory whole, so archives should
    stay in the tens of MB, as write_archives makes them.
    """
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path).select("path", "content")
    return files.mapInArrow(_read, RECORDS)


def archive_pages(spark, data_dir):
    """Write every page to WARC archives, read them back, and report each page's record."""
    path = run_dir(spark, "archives")
    write_archives(read_table(spark, data_dir, "pages"), path)
    page = lambda c: F.expr(f"try_cast(substring({c}, {len('urn:page:') + 1}) as bigint)")
    return read_archives(spark, path).filter("fault is null").select(
        page("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
        page("refers_to").alias("refers_to"))
