"""Find secrets in texts and tell copied examples from live-looking credentials.

Fixed patterns find assignments of passwords and tokens, access keys and long hexadecimal
strings. The frequency of a value across the corpus says more than its form: an example
key from a manual turns up with many owners, a leaked one with a single owner. So every
candidate value is counted by distinct repositories and owners. That verdict is attached
to each span, and it also decides on random-looking strings without a known form: copied
examples among them are counted, but not listed as secrets.
"""

from __future__ import annotations

import hashlib
import re
from bisect import bisect_left
from collections import Counter
from collections.abc import Callable, Iterator
from itertools import accumulate

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adresko.session import written

ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE)
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"[0-9a-f]{24,}")
RANDOM = re.compile(r"[A-Za-z0-9+/_-]{20,}")
KINDS = ("assign", "access", "hex", "random")
ASSIGNED_LETTERS = 6
#: A random-looking string mixes cases and digits and has this many bits a character.
RANDOM_BITS = 3.7
#: A value held by this many owners or more is a copied example.
EXAMPLE_OWNERS = 3

_SPANS = "array<struct<start:long,rank:int,end:long,value:long>>"


def _value_hash(value: str) -> int:
    return int.from_bytes(hashlib.blake2b(value.encode("utf-8", "replace"), digest_size=8).digest(), "little", signed=True)


def looks_random(value: str) -> bool:
    """Upper case, lower case and digits together, and no character much more common than others."""
    if not (re.search("[a-z]", value) and re.search("[A-Z]", value) and len(re.findall("[0-9]", value)) > 1):
        return False
    share = np.array(list(Counter(value).values())) / len(value)
    return float(-(share * np.log2(share)).sum()) >= RANDOM_BITS


def find_spans(text: str) -> list[tuple[int, int, int, int]]:
    """(start, rank of the kind, end, hash of the value) of all candidates, in order; in code points."""
    spans = [(m.start(), 0, m.end(), _value_hash(m[2])) for m in ASSIGN.finditer(text) if len(m[2]) >= ASSIGNED_LETTERS]
    spans += [(m.start(), 1, m.end(), _value_hash(m[0])) for m in ACCESS.finditer(text)]
    spans += [(m.start(), 2, m.end(), _value_hash(m[0])) for m in HEX.finditer(text)]
    spans.sort()
    begins = [a for a, *_ in spans]
    reach = [0, *accumulate((b for _, _, b, _ in spans), max)]  # furthest end of the spans up to each one
    for m in RANDOM.finditer(text):
        if looks_random(m[0]) and reach[bisect_left(begins, m.end())] <= m.start():
            spans.append((m.start(), 3, m.end(), _value_hash(m[0])))
    return sorted(spans)


def scan_secrets(docs: DataFrame, repository: str = "doc_id", owner: str = "source") -> DataFrame:
    """One row for each row of ``docs``: doc_id and ``spans``, ordered by start and kind.

    A span is a struct of start, kind, end (code points, end exclusive), owners and
    repositories (distinct ones whose texts hold the value) and live: true if fewer than
    ``EXAMPLE_OWNERS`` owners hold it. Copies of one text are no further evidence, whoever
    has them: each distinct text counts for the smallest of its owners alone. A null text is empty. A null repository or owner
    does not count towards the distinct ones. Rows that share a doc_id stay apart. Other
    columns are not read.
    """

    def scan(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            found = [find_spans(t or "") for t in frame.pop("text")]
            yield frame.assign(spans=[[dict(zip(("start", "rank", "end", "value"), s, strict=True)) for s in f] for f in found])

    rows = docs.select("doc_id", F.col(repository).alias("repository"), F.col(owner).alias("owner"), F.xxhash64("text").alias("copy"), "text")
    kinds = {f.name: f.dataType.simpleString() for f in rows.schema}
    found = rows.mapInPandas(scan, f"doc_id {kinds['doc_id']}, repository {kinds['repository']}, owner {kinds['owner']}, copy long, spans {_SPANS}")
    found = written(found.withColumn("row", F.monotonically_increasing_id()), "secrets")
    spans = found.select("row", "repository", "owner", "copy", F.explode("spans").alias("span"))
    # Distinct holders are counted in steps, so a value in very many documents is merged early.
    texts = spans.groupBy("span.value", "copy").agg(F.min("owner").alias("owner"), F.min("repository").alias("repository"))
    owners = texts.groupBy("value", "owner").agg(F.count_distinct("repository").alias("repositories"))
    values = owners.groupBy("value").agg(F.count("owner").alias("owners"), F.sum("repositories").alias("repositories"))
    kind = F.element_at(F.array(*map(F.lit, KINDS)), F.col("span.rank") + 1)
    judged = (
        spans.withColumn("value", F.col("span.value"))
        .join(values, "value")
        .groupBy("row")
        .agg(
            F.sort_array(
                F.collect_list(
                    F.struct("span.start", "span.rank", "span.end", kind.alias("kind"), "owners", "repositories", (F.col("owners") < EXAMPLE_OWNERS).alias("live"))
                )
            ).alias("spans")
        )
    )
    return found.select("row", "doc_id").join(judged, "row", "left").select("doc_id", F.coalesce("spans", F.array()).alias("spans"))


def span_list(spans: str, *kinds: str) -> Column:
    """``kind:start:end`` of the spans of these kinds (all if none is named), joined by commas."""
    chosen = F.filter(spans, lambda s: s["kind"].isin(*kinds)) if kinds else F.col(spans)
    return F.array_join(F.transform(chosen, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def secret_summary(found: DataFrame) -> DataFrame:
    """Counts and span lists of each document, with the number of live-looking secrets.

    Random-looking strings that are copied examples count in n_examples, but are not in ``spans``.
    """
    found = found.withColumn("listed", F.filter("spans", lambda s: (s["kind"] != "random") | s["live"]))

    def count(test: Callable[[Column], Column]) -> Column:
        return F.size(F.filter("spans", test)).cast("long")

    def count_kind(kind: str) -> Column:
        return count(lambda s: s["kind"] == kind).alias(f"n_{kind}")

    return found.select(
        "doc_id",
        *map(count_kind, KINDS[:3]),
        F.sha2(span_list("spans", *KINDS[:3]), 256).alias("base_sha256"),
        span_list("listed").alias("spans"),
        count(lambda s: s["live"]).alias("n_live"),
        count(lambda s: ~s["live"]).alias("n_examples"),
    )
