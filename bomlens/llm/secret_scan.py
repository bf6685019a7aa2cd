"""Secrets in documents, told apart by who owns them.

A key that many unrelated owners hold is a copied example; one that stays
with few owners is probably live, unless it is a known placeholder. So the scan first
finds candidates in every text, then counts over the whole corpus in how many
repositories and with how many owners each secret (by its hash) occurs.
"""

from __future__ import annotations

import hashlib
import re

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bomlens.llm.frames import free_name, small_batches, with_row_key
from bomlens.llm.spans import count_of, listed
from bomlens.staging import materialize

BASE_KINDS = ("assign", "access", "hex")
KINDS = (*BASE_KINDS, "private_key", "web_token", "prefixed")
#: A secret held by this many owners is a copied example.
EXAMPLE_OWNERS = 3
PLACEHOLDER = "<secret>"
#: Values that stand for a secret: one character throughout, or a known filler.
_FILLER = re.compile(
    r"(.)\1*|change[_-]?(?:me|this|it)|your[_.-].*|(?:example|placeholder|redacted|undefined)"
    r"|password|passwd|secret|.*EXAMPLE(?:KEY)?",
    re.IGNORECASE | re.DOTALL,
)

_ASSIGN = re.compile(
    r"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
    re.IGNORECASE | re.ASCII,
)
_ASSIGN_HINT = re.compile(r"pass|secr|toke|api", re.IGNORECASE | re.ASCII)
#: Runs are taken whole, so a run that is too short holds no later match.
_OTHERS = {
    "access": re.compile(r"AKIA[A-Z0-9]{16,}"),
    "hex": re.compile(r"[0-9a-f]{24,}"),
    # Line breaks and slashes may be escaped, as in JSON; an encrypted key has header lines.
    "private_key": re.compile(
        r"-----BEGIN [A-Z ]{0,40}PRIVATE KEY-----"
        r"(?:(?:\s|\\+[nrt])*+(?:[A-Za-z0-9]++-[A-Za-z0-9-]++|Comment|Subject|Version):[^\r\n\\]*+)*+"
        r"(?P<body>(?:[A-Za-z0-9+/=\s]|\\+[nrt/])*+)(?:-----END [A-Z ]{0,40}PRIVATE KEY-----)?"
    ),
    "web_token": re.compile(r"eyJ[A-Za-z0-9_-]{8,}+\.[A-Za-z0-9_-]{8,}+\.[A-Za-z0-9_-]{8,}+"),
    "prefixed": re.compile(r"\b(?:gh[pousr]_[A-Za-z0-9]{30,}|xox[abprs]-[A-Za-z0-9-]{10,}|sk_live_[A-Za-z0-9]{16,})"),
}
_BREAKS = re.compile(r"\s|\\+[nrt]|\\+(?=/)")
_HINTS = {"access": "AKIA", "private_key": "-----BEGIN ", "web_token": "eyJ"}
_CANDIDATE = pa.struct(
    [
        ("kind", pa.string()),
        ("start", pa.int64()),
        ("end", pa.int64()),
        ("value_start", pa.int64()),
        ("secret", pa.string()),
        ("filler", pa.bool_()),
    ]
)
_CANDIDATES = (
    "array<struct<kind:string,start:bigint,end:bigint,value_start:bigint,secret:string,filler:boolean>>"
)


def candidates(text: str | None) -> list[dict]:
    """Everything in ``text`` with the form of a secret."""
    if not text:
        return []
    found = []

    def add(kind: str, start: int, end: int, at: int, value: str) -> None:
        digest = hashlib.sha256(value.encode("utf-8", "replace")).hexdigest()[:32]
        found.append(
            {
                "kind": kind,
                "start": start,
                "end": end,
                "value_start": at,
                "secret": digest,
                "filler": _FILLER.fullmatch(value) is not None,
            }
        )

    if _ASSIGN_HINT.search(text):
        for m in _ASSIGN.finditer(text):
            if m.end(1) - m.start(1) >= 6:
                add("assign", m.start(), m.end(), m.start(1), m[1])
    for kind, pattern in _OTHERS.items():
        if _HINTS.get(kind, "") in text:
            for m in pattern.finditer(text):
                # The same key counts as one however its lines are broken.
                value = _BREAKS.sub("", m["body"]) if kind == "private_key" else m[0]
                if value:
                    add(kind, m.start(), m.end(), m.start(), value)
    return found


def _find(texts: pa.Array) -> pa.Array:
    return pa.array([candidates(t.as_py()) for t in texts], pa.list_(_CANDIDATE))


def judged_secrets(docs: DataFrame, owner: str = "source") -> DataFrame:
    """(doc_id, spans): every document with its candidates, each with the
    number of ``repositories`` (documents) and ``owners`` that hold the same
    secret, and whether it looks ``live``: held by few owners and no known
    placeholder.

    ``docs`` needs ``doc_id``, ``text`` and the owner column; null is an owner
    like any other. Null and empty texts have no spans. Rows with a null or
    repeated id are documents like any other, each with spans of its own.
    """
    small_batches(docs.sparkSession)
    find = F.arrow_udf(_find, _CANDIDATES)
    found = materialize(
        docs.select(
            F.monotonically_increasing_id().alias("row"), "doc_id", F.col(owner).cast("string").alias("owner"), find(F.col("text").cast("string")).alias("spans")
        )
    )
    some = found.where(F.size("spans") > 0)
    held = some.select(
        "owner", F.explode(F.array_distinct(F.transform("spans", lambda s: s["secret"]))).alias("secret")
    )
    counts = (
        held.groupBy("secret", "owner")
        .agg(F.count("*").alias("n"))
        .groupBy("secret")
        .agg(F.sum("n").alias("repositories"), F.count("*").alias("owners"))
    )
    span = some.select("row", F.explode("spans").alias("span")).withColumn("secret", F.col("span.secret"))
    live = (F.col("owners") < EXAMPLE_OWNERS) & ~F.col("span.filler")
    judged = (
        span.join(counts, "secret")
        .select(
            "row",
            F.struct(
                "span.kind", "span.start", "span.end", "span.value_start", "repositories", "owners", live.alias("live")
            ).alias("span"),
        )
        .groupBy("row")
        .agg(F.collect_list("span").alias("spans"))
    )
    none = F.array().cast(judged.schema["spans"].dataType)
    return found.select("row", "doc_id").join(judged, "row", "left").select(
        "doc_id", F.coalesce("spans", none).alias("spans")
    )


def secret_report(docs: DataFrame) -> DataFrame:
    """One row per row of ``docs``, whatever its id: what was found, and how many
    of its secrets look live or are copied examples. Texts that are null or
    empty hold nothing, and an empty table gives an empty result."""
    spans = F.col("spans")
    live: Column = F.size(F.filter(spans, lambda s: s["live"])).cast("long")
    return judged_secrets(docs).select(
        "doc_id",
        *[count_of(spans, kind).alias(f"n_{kind}") for kind in BASE_KINDS],
        F.sha2(listed(spans, BASE_KINDS), 256).alias("base_sha256"),
        listed(spans, KINDS).alias("spans"),
        live.alias("n_live"),
        (F.size(spans) - live).alias("n_example"),
    )


def _blank_out(texts: pd.Series, spans: pd.Series) -> pd.Series:
    out = []
    for text, ranges in zip(texts, spans, strict=True):
        if text is not None and ranges is not None and len(ranges):
            parts, at = [], 0
            for begin, end in sorted((r["value_start"], r["end"]) for r in ranges):
                if begin >= at:
                    parts += [text[at:begin], PLACEHOLDER]
                at = max(at, end)
            text = "".join([*parts, text[at:]])
        out.append(text)
    return pd.Series(out, dtype=object)


def remove_live_secrets(docs: DataFrame) -> DataFrame:
    """``docs`` with ``PLACEHOLDER`` in place of each secret that looks live.
    No document is dropped, also none with a null or repeated id; copied
    examples stay."""
    columns, row = docs.columns, free_name(docs, "secret_row")
    key, spans = free_name(docs, "secret_doc"), free_name(docs, "secret_spans")
    docs = with_row_key(docs, row)
    live = judged_secrets(docs.select(docs[row].alias("doc_id"), "text", "source")).select(
        F.col("doc_id").alias(key), F.filter("spans", lambda s: s["live"]).alias(spans)
    )
    live = live.where(F.size(spans) > 0)
    blank_out = F.pandas_udf(_blank_out, "string")
    return (
        docs.join(live, docs[row] == live[key], "left")
        .withColumn(
            "text",
            F.when(F.col(spans).isNull(), F.col("text")).otherwise(blank_out(F.col("text").cast("string"), spans)),
        )
        .select(*columns)
    )
