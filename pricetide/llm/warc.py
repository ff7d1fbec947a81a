"""Web archives: WARC files written and read with Spark, and a merged index of their captures.

Each page becomes a record; a payload that occurs again is stored once and revisited by the other
records. Every archive file is indexed on its own, as a run sorted by URL key and time. The runs
are then merged range by range with a loser tree into capture histories in global order.
"""

from __future__ import annotations

import gzip
import hashlib
import io
import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

END = "\r\n"
RECORD = "urn:page:"
ORDER = ["url_key", "captured", "record_id"]
INDEX = (
    "url_key string, captured string, record_id string, url string, record_type string, "
    "refers_to string, payload_bytes bigint, payload_digest string, place bigint"
)


def write_archives(
    pages: DataFrame,
    folder: str,
    id_col: str = "page_id",
    url_col: str = "url",
    body_col: str = "html",
    time: str | F.Column = "1970-01-01T00:00:00Z",
    least_bytes: int = 100,
    file_records: int = 20_000,
) -> None:
    """Write one record for each page into gzipped WARC files below ``folder``.

    Of pages with equal payloads of ``least_bytes`` or more, the one with the smallest id is stored
    as a response and the others as revisits of it; smaller payloads are always stored. Rows that
    repeat the smallest id are all responses. A null body is an empty payload, a null URL the
    record's own name. ``time`` is the capture time, as ISO 8601 text.
    """
    body = F.coalesce(F.col(body_col).cast("string"), F.lit(""))
    rows = pages.select(
        F.col(id_col).alias("id"),
        F.regexp_replace(F.col(url_col), r"[\r\n\s]", "%20").alias("url"),
        body.alias("body"),
        F.sha2(body.cast("binary"), 256).alias("digest"),
        F.octet_length(body).alias("bytes"),
        (F.lit(time) if isinstance(time, str) else time).alias("time"),
    )
    repeated = (
        rows.where(F.col("bytes") >= least_bytes)
        .groupBy("digest")
        .agg(F.min("id").alias("first"), F.max("id").alias("last"))
        .where("first < last")
        .select("digest", "first")
    )
    revisit = F.coalesce(F.col("id") > F.col("first"), F.lit(False))
    http = F.concat(
        F.lit(f"HTTP/1.1 200 OK{END}Content-Type: text/html; charset=UTF-8{END}Content-Length: "),
        F.col("bytes"),
        F.lit(END + END),
    )
    name = F.concat(F.lit(RECORD), F.coalesce(F.col("id").cast("string"), F.lit("")))
    refers = F.concat(F.lit(f"{END}WARC-Refers-To: <{RECORD}"), F.col("first"), F.lit(">"))
    size = F.octet_length(http) + F.when(revisit, 0).otherwise(F.col("bytes"))
    profile = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
    record = F.concat(
        F.lit(f"WARC/1.1{END}WARC-Type: "),
        F.when(revisit, "revisit").otherwise("response"),
        F.lit(f"{END}WARC-Record-ID: <"),
        name,
        F.lit(f">{END}WARC-Date: "),
        F.col("time"),
        F.lit(f"{END}WARC-Target-URI: "),
        F.coalesce("url", name),
        F.lit(f"{END}WARC-Payload-Digest: sha256:"),
        F.col("digest"),
        F.when(revisit, F.concat(refers, F.lit(f"{END}WARC-Profile: {profile}"))).otherwise(""),
        F.lit(f"{END}Content-Type: application/http; msgtype=response{END}Content-Length: "),
        size,
        F.lit(END + END),
        http,
        F.when(revisit, "").otherwise(F.col("body")),
    )
    (
        rows.join(repeated, "digest", "left")
        .select(record.alias("record"))
        .write.option("lineSep", END + END)  # what ends a record
        .option("compression", "gzip")
        .option("maxRecordsPerFile", file_records)
        .text(folder)
    )


def url_key(url: str) -> str:
    """The URL with its host's parts in reverse, so that a site's captures sort together."""
    found = re.fullmatch(r"https?://(?:www\.)?([^/:?#]+)(?::\d+)?([^#]*).*", url, re.I)
    if not found:
        return url
    return ",".join(reversed(found[1].lower().split("."))) + ")" + (found[2] or "/")


def records(archive: bytes) -> Iterator[tuple[int, dict[str, str], bytes]]:
    """Place, headers and block of each record of a gzipped WARC file."""
    with gzip.open(io.BytesIO(archive)) as file:
        place = 0
        while line := file.readline():
            head = {}
            while (field := file.readline()) not in (b"\r\n", b""):
                key, _, value = field.decode("utf-8").rstrip("\r\n").partition(": ")
                head[key] = value
                line += field
            block = file.read(int(head["Content-Length"]))
            yield place, head, block
            place += len(line) + 2 + len(block) + len(file.read(4))


def index_entry(place: int, head: dict[str, str], block: bytes) -> tuple:
    """What the index says of a record; a stored payload's size and digest are taken from it."""
    http, _, payload = block.partition(b"\r\n\r\n")
    stored = head["WARC-Type"] == "response"
    size = len(payload) if stored else int(re.search(rb"Content-Length: (\d+)", http)[1])
    digest = hashlib.sha256(payload).hexdigest() if stored else head["WARC-Payload-Digest"][7:]
    url, refers = head["WARC-Target-URI"], head.get("WARC-Refers-To")
    name = head["WARC-Record-ID"].strip("<>")
    return (
        *(url_key(url), head["WARC-Date"], name, url, head["WARC-Type"]),
        *(refers and refers.strip("<>"), size, digest, place),
    )


def index_archives(spark: SparkSession, folder: str) -> DataFrame:
    """A run for each archive file: its index entries, sorted by URL key, time and record."""

    def runs(files: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        names = [field.split()[0] for field in INDEX.split(", ")]
        for batch in files:
            for path, content in zip(batch.path, batch.content, strict=True):
                run = sorted(index_entry(*record) for record in records(content))
                yield pd.DataFrame(run, columns=names).assign(archive=path)

    files = spark.read.format("binaryFile").load(folder).select("path", "content")
    return files.mapInPandas(runs, INDEX + ", archive string")


class LoserTree:
    """Merges sorted runs: each inner node keeps the loser of its match, the root the winner."""

    def __init__(self, runs: list[Iterator[tuple]]):
        self.runs = runs
        self.heads = [next(run, None) for run in runs]
        self.losers = [-1] * len(runs)
        for k in range(len(runs)):
            self.play(k)

    def beats(self, one: int, other: int) -> bool:
        a, b = self.heads[one], self.heads[other]
        return a is not None and (b is None or (a, one) < (b, other))

    def play(self, winner: int) -> None:
        """Let a run's new head rise from its leaf; it waits where no opponent has come yet."""
        node = (winner + len(self.runs)) // 2
        while node:
            loser = self.losers[node]
            if loser < 0:
                self.losers[node] = winner
                return
            if self.beats(loser, winner):
                self.losers[node], winner = winner, loser
            node //= 2
        self.losers[0] = winner

    def __iter__(self) -> Iterator[tuple]:
        while self.runs and (head := self.heads[self.losers[0]]) is not None:
            winner = self.losers[0]
            yield head
            self.heads[winner] = next(self.runs[winner], None)
            self.play(winner)


def merge_runs(runs: DataFrame) -> DataFrame:
    """All index entries in global order of URL key, time and record.

    The key space is cut into ranges of like size, also within the captures of one URL; a task
    merges what the runs hold of its range.
    """

    def merged(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held = list(batches)
        if held:
            rows = pd.concat(held, ignore_index=True)
            keys = list(zip(*(rows[name] for name in ORDER), rows.index, strict=True))
            parts = rows.groupby("archive", sort=True).indices.values()
            order = [entry[-1] for entry in LoserTree([iter([keys[k] for k in part]) for part in parts])]
            yield rows.iloc[order]

    ranged = runs.repartitionByRange(*ORDER).sortWithinPartitions("archive", *ORDER)
    return ranged.mapInPandas(merged, runs.schema)
