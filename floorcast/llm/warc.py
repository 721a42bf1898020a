"""Write web captures to WARC archives and find them again through a two-level index.

Captures are range-partitioned and sorted by URL key (host reversed, so that a
site's pages lie together).  Each task writes one archive of gzip members, and
beside it an index: compressed blocks of sorted keys, then a directory with one
line per block.  A lookup searches the list of archives, then an archive's
directory, by bisection, and reads only the block and the records it names.

Payloads that repeat are stored once; the other captures become revisit records.

Files are written through the file system that the folder's URI names, under a
name of their own for each task attempt.  Only archives that a finished task
reported are listed, so a retried task leaves nothing that is read later.

Defined results for unusual input: a null page body is an empty payload; a null
or malformed URL is kept under its own text as key; repeated page ids each get a
record; a page without an id revisits an equal one that has an id, if there is
one; an empty table gives no archives.
"""

from __future__ import annotations

import base64
import bisect
import gzip
import hashlib
import json
import uuid
from collections.abc import Iterator
from datetime import datetime, timezone

import pandas as pd
from pyarrow import fs
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from floorcast.llm.text import staged

BLOCK_RECORDS = 256
ARCHIVES = "archive string, first_key string, last_key string, directory_offset long, records long"
CAPTURES = ("page_id long, url string, url_key string, record_type string, refers_to long, "
            "payload_bytes long, payload_digest string, payload binary")


def url_key(url: str) -> Column:
    """Sort key of a URL: host parts reversed, then path and query, without scheme, port and fragment."""
    parts = r"^[A-Za-z][A-Za-z0-9+.\-]*://(?:[^/?#@]*@)?([^/:?#]+)(?::\d*)?([^#]*)"
    host = F.lower(F.regexp_extract(url, parts, 1))
    path = F.regexp_extract(url, parts, 2)
    key = F.concat(F.array_join(F.reverse(F.split(host, r"\.")), ","), F.lit(")"),
                   F.when(path == "", "/").otherwise(path))
    return F.when(F.col(url).isNull(), "").when(host == "", F.col(url)).otherwise(key)


def _record(page, keeper: str | None, captured_at: str) -> bytes:
    """One WARC record: a response with the payload, or a revisit of page ``keeper`` with its headers only."""
    digest = base64.b32encode(bytes.fromhex(page.sha1)).decode()
    revisit = keeper is not None
    http = (f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
            f"Content-Length: {page.payload_bytes}\r\n\r\n").encode()
    block = http if revisit else http + page.payload
    head = [f"WARC-Type: {'revisit' if revisit else 'response'}", f"WARC-Record-ID: <urn:page:{page.page_id or ''}>",
            f"WARC-Date: {captured_at}", f"WARC-Target-URI: {''.join((page.url or '').splitlines())}",
            f"WARC-Payload-Digest: sha1:{digest}", "Content-Type: application/http; msgtype=response",
            f"Content-Length: {len(block)}"]
    if revisit:
        head += ["WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
                 f"WARC-Refers-To: <urn:page:{keeper}>"]
    return ("WARC/1.1\r\n" + "\r\n".join(head)).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def parse_record(data: bytes) -> dict:
    """Headers and payload of one WARC record; the digest is computed from the payload where there is one."""
    head, _, rest = data.partition(b"\r\n\r\n")
    lines = head.decode().split("\r\n")
    if not lines[0].startswith("WARC/"):
        raise ValueError(f"not a WARC record: {lines[0][:40]!r}")
    headers = dict(line.split(": ", 1) if ": " in line else (line.rstrip(":"), "") for line in lines[1:])
    http, _, payload = rest[:int(headers["Content-Length"])].partition(b"\r\n\r\n")
    number = lambda name: headers.get(name, "").removeprefix("<urn:page:").rstrip(">")
    of = lambda name: int(number(name)) if number(name) else None
    told = headers["WARC-Payload-Digest"].removeprefix("sha1:")
    revisit = headers["WARC-Type"] == "revisit"
    if not revisit and base64.b32encode(hashlib.sha1(payload).digest()).decode() != told:
        raise ValueError(f"payload of {headers['WARC-Record-ID']} doesn't match its digest")
    size = next(int(x.split(b":")[1]) for x in http.split(b"\r\n") if x.lower().startswith(b"content-length"))
    return {"page_id": of("WARC-Record-ID"), "url": headers["WARC-Target-URI"], "record_type": headers["WARC-Type"],
            "refers_to": of("WARC-Refers-To"), "payload_bytes": size, "payload_digest": told,
            "payload": None if revisit else payload}


def write_archives(pages: DataFrame, folder: str, captured_at: str | None = None, revisit_from: int = 0) -> DataFrame:
    """Write each row of ``pages`` (page_id, url, html) as a WARC record under ``folder``.

    Of payloads that are equal and at least ``revisit_from`` bytes long, the one
    with the largest page_id is stored.  Returns the list of archives.

    Only digests are compared across pages.  Each repeated payload gets a notice
    that names the stored page and sorts right before its own page, so page
    bodies are shuffled once.
    """
    captured_at = captured_at or datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    payload = F.coalesce(F.col("html"), F.lit("")).cast("binary")
    hashed = pages.select(url_key("url").alias("url_key"), "page_id", F.sha1(payload).alias("sha1"), "url",
                          F.length(payload).cast("long").alias("payload_bytes"), payload.alias("payload"))
    digests = hashed.where(F.col("payload_bytes") >= revisit_from).select("url_key", "page_id", "sha1")
    stored = (digests.groupBy("sha1").agg(F.max("page_id").alias("keeper"), F.count(F.lit(1)).alias("copies"))
              .where("copies > 1 and keeper is not null").drop("copies"))
    notices = digests.join(stored, "sha1").where(~F.col("page_id").eqNullSafe(F.col("keeper"))).distinct()
    ready = hashed.unionByName(notices, allowMissingColumns=True)
    parts = max(1, int(pages.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    place = ["url_key", "page_id", "sha1"]
    ordered = (ready.repartitionByRange(parts, *place)
               .sortWithinPartitions(*place, F.col("keeper").asc_nulls_last())
               .withColumns({c: F.col(c).cast("string") for c in ("page_id", "keeper", "payload_bytes")}))

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        system, base = fs.FileSystem.from_uri(folder)
        system.create_dir(base, recursive=True)
        name = f"captures-{uuid.uuid4().hex}"
        archive = index = None
        entries, directory, first, last, at, index_at, n = [], [], None, None, 0, 0, 0
        noticed = keeper = None

        def close_block() -> None:
            nonlocal index_at
            block = gzip.compress("\n".join(json.dumps(e) for e in entries).encode(), 4)
            directory.append([entries[0][0], index_at, len(block)])
            index.write(block)
            index_at += len(block)
            entries.clear()

        for batch in batches:
            for page in batch.itertuples(index=False):
                identity = (page.url_key, page.page_id, page.sha1)
                if page.payload is None:
                    noticed, keeper = identity, page.keeper
                    continue
                if archive is None:
                    archive = system.open_output_stream(f"{base}/{name}.warc.gz", compression=None)
                    index = system.open_output_stream(f"{base}/{name}.index", compression=None)
                    first = page.url_key
                member = gzip.compress(_record(page, keeper if identity == noticed else None, captured_at), 4)
                archive.write(member)
                entries.append([page.url_key, at, len(member)])
                last, at, n = page.url_key, at + len(member), n + 1
                if len(entries) == BLOCK_RECORDS:
                    close_block()
        if archive is None:
            return
        if entries:
            close_block()
        index.write(gzip.compress(json.dumps(directory).encode(), 4))
        index.close()
        archive.close()
        yield pd.DataFrame({"archive": [name], "first_key": [first], "last_key": [last],
                            "directory_offset": [index_at], "records": [n]})

    return staged(ordered.mapInPandas(write, ARCHIVES), "archives")


def find_captures(archives: DataFrame, folder: str, keys: DataFrame, payloads: bool = True) -> DataFrame:
    """All captures whose URL key is among ``keys`` (url_key, each once), read by ranges from the archives.

    The list of archives has one short row per archive and is sent to the tasks;
    directories and blocks are read where they are needed.
    """
    listed = sorted((tuple(row) for row in archives.collect()), key=lambda a: (a[1], a[2]))
    shared = keys.sparkSession.sparkContext.broadcast(listed)

    def locate(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        # Archives are cut from one sorted sequence: both their first and their last keys ascend.
        firsts, lasts = [a[1] for a in shared.value], [a[2] for a in shared.value]
        for batch in batches:
            spans = [(key, bisect.bisect_left(lasts, key), bisect.bisect_right(firsts, key)) for key in batch["url_key"]]
            rows = [(i, key) for key, low, high in spans for i in range(low, high)]
            yield pd.DataFrame(rows, columns=["archive_no", "url_key"])

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        system, base = fs.FileSystem.from_uri(folder)
        opened, archive, index, directory, firsts, block_no, block = None, None, None, [], [], None, []
        for batch in batches:
            found: list[dict] = []
            for archive_no, key in zip(batch["archive_no"], batch["url_key"]):
                if archive_no != opened:
                    name, _, _, offset, _ = shared.value[archive_no]
                    archive = system.open_input_file(f"{base}/{name}.warc.gz")
                    index = system.open_input_file(f"{base}/{name}.index")
                    directory = json.loads(gzip.decompress(index.read_at(index.size() - offset, offset)))
                    firsts, opened, block_no = [d[0] for d in directory], archive_no, None
                # A key may start at the end of the block before the first one that begins with it.
                for i in range(max(0, bisect.bisect_left(firsts, key) - 1), bisect.bisect_right(firsts, key)):
                    if i != block_no:
                        _, offset, length = directory[i]
                        block = [json.loads(x) for x in gzip.decompress(index.read_at(length, offset)).split(b"\n")]
                        block_no = i
                    keys_here = [e[0] for e in block]
                    own = block[bisect.bisect_left(keys_here, key):bisect.bisect_right(keys_here, key)]
                    if not own:
                        continue
                    # Captures of one key are neighbours in the archive: one read fetches them all.
                    start = own[0][1]
                    data = archive.read_at(own[-1][1] + own[-1][2] - start, start)
                    for _, offset, length in own:
                        record = parse_record(gzip.decompress(data[offset - start:offset - start + length]))
                        found.append(record | {"url_key": key} | ({} if payloads else {"payload": None}))
                        if len(found) >= 1000:
                            yield _captures(found)
                            found = []
            yield _captures(found)

    located = keys.select("url_key").mapInPandas(locate, "archive_no int, url_key string")
    # One task an archive: keys are few bytes, but each may stand for large payloads.
    return (located.repartitionById(max(1, len(listed)), "archive_no").sortWithinPartitions("archive_no", "url_key")
            .mapInPandas(read, CAPTURES))


def _captures(found: list[dict]) -> pd.DataFrame:
    # Built as nullable integers at once: large ids beside a null would lose digits as floats.
    types = {name: "Int64" if kind == "long" else object for name, kind in (c.split() for c in CAPTURES.split(", "))}
    return pd.DataFrame({name: pd.Series([row[name] for row in found], dtype=t) for name, t in types.items()})
