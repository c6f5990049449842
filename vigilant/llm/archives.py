"""Web archives packaged as ZIP files: WARC records and their index, stored uncompressed.

A package holds ``archive/data.warc.gz``, in which every record is a gzip member of
its own, and ``indexes/index.cdxj`` with each record's place. As both members are
stored and not deflated, a record can be read by its byte range in the package. The
reader takes the package's directory from the end of the file, then the index, then
only the ranges of records; nothing is extracted.

Packages may lie wherever ``pyarrow.fs`` can reach: local or shared folders, S3, HDFS.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import json
import re
import struct
import uuid
import zipfile
from collections.abc import Iterable, Iterator

import pandas as pd
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

WARC, INDEXES = "archive/data.warc.gz", "indexes/"
INDEX = f"{INDEXES}index.cdxj"
#: A package is closed when it has this many bytes or records, which bounds the index kept in memory.
PACKAGE_BYTES, PACKAGE_RECORDS = 1 << 30, 1_000_000
#: Neighbouring records are read together up to this many bytes.
RANGE_BYTES = 8 << 20
RECORDS = ("record_id string, record_type string, target_uri string, refers_to string, "
           "payload_digest string, payload_bytes long, payload binary")


def _open(uri: str) -> tuple[fs.FileSystem, str]:
    """File system and path of a folder or file, also for Spark's ``file:/path`` form."""
    uri = re.sub(r"^file:/+", "/", uri)
    return (fs.LocalFileSystem(), uri) if uri.startswith("/") else fs.FileSystem.from_uri(uri)


# --- records -------------------------------------------------------------------------

def encode_record(record_id: str, url: str | None, payload: bytes, digest: str, refers_to: str | None) -> bytes:
    """One WARC record as a gzip member: a response, or a revisit without payload."""
    http = (f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
            f"Content-Length: {len(payload)}\r\n\r\n").encode()
    block = http if refers_to else http + payload
    fields = {"WARC-Type": "revisit" if refers_to else "response", "WARC-Record-ID": f"<{record_id}>",
              "WARC-Date": "1970-01-01T00:00:00Z", "WARC-Payload-Digest": f"sha1:{digest}",
              "Content-Type": "application/http; msgtype=response", "Content-Length": str(len(block))}
    if url is not None:
        fields["WARC-Target-URI"] = re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", url)
    if refers_to:
        fields["WARC-Refers-To"] = f"<{refers_to}>"
        fields["WARC-Profile"] = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields.items()) + "\r\n"
    return gzip.compress(head.encode() + block + b"\r\n\r\n", 6, mtime=0)


def decode_record(member: bytes) -> tuple:
    """The values of ``RECORDS`` of one record; a payload that misses its digest raises."""
    head, _, rest = gzip.decompress(member).partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = rest[:int(fields["Content-Length"])].partition(b"\r\n\r\n")
    size = int(re.search(rb"(?i)content-length: (\d+)", http)[1])
    digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
    revisit = fields["WARC-Type"] == "revisit"
    if not revisit and (len(payload) != size or payload_digest(payload) != digest):
        raise ValueError(f"damaged payload in record {fields['WARC-Record-ID']}")
    named = [fields.get(name, "").strip("<>") or None for name in ("WARC-Record-ID", "WARC-Refers-To")]
    return (named[0], fields["WARC-Type"], fields.get("WARC-Target-URI"), named[1], digest, size,
            None if revisit else payload)


def payload_digest(payload: bytes) -> str:
    """SHA-1 in base32, as WARC files have it."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


# --- packages ------------------------------------------------------------------------

class PackageWriter:
    """Writes one package under a passing name; closing it gives it its own."""

    def __init__(self, folder: str, name: str):
        self.files, root = _open(folder)
        self.path, self.passing = f"{root}/{name}", f"{root}/_{name}-{uuid.uuid4().hex}"
        self.out = self.files.open_output_stream(self.passing)
        self.zip = zipfile.ZipFile(self.out, "w", zipfile.ZIP_STORED)
        self.warc = self.zip.open(zipfile.ZipInfo(WARC), "w", force_zip64=True)
        self.index: list[str] = []
        self.size = 0

    def add(self, url: str | None, record: bytes) -> None:
        self.warc.write(record)
        place = {"offset": self.size, "length": len(record), "filename": WARC}
        self.index.append(f"{json.dumps(url or '')} 19700101000000 {json.dumps(place)}\n")
        self.size += len(record)

    def close(self) -> None:
        self.warc.close()
        self.zip.writestr(zipfile.ZipInfo(INDEX), "".join(sorted(self.index)))
        self.zip.close()
        self.out.close()
        self.files.move(self.passing, self.path)


def directory(file, size: int) -> dict[str, tuple[int, int]]:
    """Start and length of each stored member of a ZIP file, from its central directory."""
    tail_at = max(0, size - (1 << 16) - 22 - 20)
    tail = file.read_at(size - tail_at, tail_at)
    end = tail.rfind(b"PK\5\6")
    while end >= 0 and end + 22 + int.from_bytes(tail[end + 20:end + 22], "little") != len(tail):
        end = tail.rfind(b"PK\5\6", 0, end)
    if end < 0:
        raise ValueError("not a ZIP file, or cut off")
    length, start = struct.unpack_from("<II", tail, end + 12)
    if tail[end - 20:end - 16] == b"PK\6\7":  # ZIP64: the true values are in another record
        at = struct.unpack_from("<Q", tail, end - 12)[0]
        length, start = struct.unpack_from("<QQ", file.read_at(56, at), 40)
    entries, at, members = file.read_at(length, start), 0, {}
    while at < len(entries):
        method, = struct.unpack_from("<H", entries, at + 10)
        packed, full, n_name, n_extra, n_comment = struct.unpack_from("<IIHHH", entries, at + 20)
        header, = struct.unpack_from("<I", entries, at + 42)
        name = entries[at + 46:at + 46 + n_name].decode()
        extra = entries[at + 46 + n_name:at + 46 + n_name + n_extra]
        while len(extra) >= 4:
            kind, n = struct.unpack_from("<HH", extra)
            if kind == 1:  # 64-bit values, only of the fields that are full above
                wide = iter(struct.unpack_from(f"<{n // 8}Q", extra, 4))
                full = next(wide) if full == 0xFFFFFFFF else full
                packed = next(wide) if packed == 0xFFFFFFFF else packed
                header = next(wide) if header == 0xFFFFFFFF else header
            extra = extra[4 + n:]
        if method == 0:
            local = struct.unpack_from("<HH", file.read_at(30, header), 26)
            members[name] = (header + 30 + sum(local), packed)
        elif name.startswith(INDEXES):
            raise ValueError(f"index {name} is compressed in its package")
        at += 46 + n_name + n_extra + n_comment
    return members


def index_members(members: dict[str, tuple[int, int]]) -> list[str]:
    """Names of a package's indexes; one of an unknown format raises, as its records would be missed."""
    names = [name for name in members if name.startswith(INDEXES) and not name.endswith("/")]
    if not names or (unknown := [name for name in names if not name.endswith(".cdxj")]):
        raise ValueError(f"can't read index {', '.join(unknown)}" if names else "package without an index")
    return names


# --- Spark ---------------------------------------------------------------------------

def write_archives(pages: DataFrame, folder: str, min_bytes: int = 0) -> int:
    """Write a record per row of ``pages`` (page_id, url, html) and return their number.

    The payload is the html in UTF-8, empty for null. Of equal payloads of at least
    ``min_bytes`` bytes, the row with the largest page_id becomes a response and
    the others revisit it; rows that repeat this page_id are responses too. Rows with
    a null page_id revisit if another row of the same payload has one. Other columns
    are ignored; an empty table writes no package.
    """
    rows = pages.select("page_id", F.col("url").cast("string").alias("url"),
                        F.coalesce("html", F.lit("")).alias("html")).withColumn("sha", F.sha1(F.encode("html", "UTF-8")))
    latest = (rows.where(F.octet_length("html") >= min_bytes).groupBy("sha")
              .agg(F.max("page_id").alias("first_id"), F.count(F.lit(1)).alias("n")).where("n > 1"))
    records = (rows.join(latest.select("sha", "first_id"), "sha", "left")
               .withColumn("refers_to", F.when(~F.col("page_id").eqNullSafe(F.col("first_id")), F.col("first_id")))
               .sortWithinPartitions("page_id", "url").select("page_id", "url", "html", "refers_to",
                                                              F.spark_partition_id().alias("part")))

    def write(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        package, n, total = None, 0, 0
        for batch in batches:
            columns = (batch[c].astype(object).where(batch[c].notna(), None) for c in batch)
            for page_id, url, html, refers_to, part in zip(*columns, strict=True):
                if package is None:
                    package = PackageWriter(folder, f"part-{part:06d}-{n:04d}.wacz")
                payload = html.encode()
                package.add(url, encode_record(
                    f"urn:page:{'' if page_id is None else int(page_id)}", url, payload, payload_digest(payload),
                    None if refers_to is None else f"urn:page:{int(refers_to)}"))
                total += 1
                if package.size >= PACKAGE_BYTES or len(package.index) >= PACKAGE_RECORDS:
                    package.close()
                    package, n = None, n + 1
        if package is not None:
            package.close()
        yield pd.DataFrame({"records": [total]})

    files, root = _open(folder)
    files.create_dir(root, recursive=True)
    return records.mapInPandas(write, "records long").agg(F.sum("records")).first()[0] or 0


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """All records of the packages in a folder, with the columns of ``RECORDS``.

    ``payload`` is null for revisits; ``payload_bytes`` and ``payload_digest`` are those
    of the full payload for both kinds. A package may have several indexes; a record that
    more than one of them lists is read once.
    """
    packages = (spark.read.format("binaryFile").option("pathGlobFilter", "*.wacz").load(folder)
                .select("path", "length"))

    def places(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for path, size in zip(batch["path"], batch["length"], strict=True):
                files, name = _open(path)
                with files.open_input_file(name) as file:
                    members = directory(file, size)
                    lines = [json.loads(line[line.rindex("{"):])
                             for start, length in map(members.get, index_members(members))
                             for line in file.read_at(length, start).decode().splitlines()]
                yield pd.DataFrame({"path": path, "start": [members[x["filename"]][0] + x["offset"] for x in lines],
                                    "size": [x["length"] for x in lines]}).drop_duplicates()

    def records(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        columns = [field.split()[0] for field in RECORDS.split(", ")]
        for batch in batches:
            for (path, _), near in batch.groupby(["path", "block"]):
                files, name = _open(path)
                first, last = near["start"].min(), (near["start"] + near["size"]).max()
                with files.open_input_file(name) as file:
                    data = file.read_at(int(last - first), int(first))
                yield pd.DataFrame([decode_record(data[a:a + n]) for a, n in
                                    zip(near["start"] - first, near["size"], strict=True)], columns=columns)

    return (packages.mapInPandas(places, "path string, start long, size long")
            .withColumn("block", F.floor(F.col("start") / RANGE_BYTES))
            .repartition("path", "block").sortWithinPartitions("path", "start")
            .mapInPandas(records, RECORDS))


def page_records(records: DataFrame) -> DataFrame:
    """Records of :func:`write_archives` by page: what each holds and which page it refers to."""
    def page(column: str) -> Column:
        return F.regexp_extract(column, r"urn:page:(-?\d+)$", 1).try_cast("long")

    return records.select(page("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
                          page("refers_to").alias("refers_to"), "target_uri")
