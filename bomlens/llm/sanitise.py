"""Sanitising personal data, and the terms that give it away.

Taking out an e-mail address is not enough if the words around it occur with
no one else: whoever knows the corpus can tell whom the text is about. So
besides the personal data itself (the protected entities), the corpus tells
how strongly each term of a text reveals an entity in it: the information that
the term gives about it, as a share of all there is to know. Terms above a
threshold are taken out of the texts that hold the entity, wherever they occur
there; numbers are generalised to their length.
"""

from __future__ import annotations

import re

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bomlens.llm.frames import free_name, small_batches
from bomlens.llm.spans import count_of, listed
from bomlens.llm.words import ALPHANUMERIC, hash_words, text_slices
from bomlens.staging import materialize

BASE_KINDS = ("email", "ip", "card", "phone")
KINDS = (*BASE_KINDS, "term")
#: Texts without a bond between term and entity that every estimate starts from.
PRIOR_TEXTS = 1.5
#: Share of an entity's information above which a term discloses it.
MAX_DISCLOSURE = 0.8
#: Terms are counted over the corpus if their hash falls on a marked bit.
MARK_BITS = 1 << 20

_LOCAL_CHARACTERS = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]+)+")
#: Digit runs are taken whole, so an address never starts within one.
_IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_DOUBLED = (0, 2, 4, 6, 8, 1, 3, 5, 7, 9)


def _luhn(digits: str) -> bool:
    total = sum(int(d) for d in digits[-1::-2]) + sum(_DOUBLED[int(d)] for d in digits[-2::-2])
    return total % 10 == 0


def entities(text: str | None) -> list[tuple[str, int, int]]:
    """(kind, start, end) of the personal data in ``text``."""
    if not text:
        return []
    found = []
    at, done = text.find("@"), 0
    while at >= 0:
        begin = at
        while begin > done and text[begin - 1] in _LOCAL_CHARACTERS:
            begin -= 1
        domain = _DOMAIN.match(text, at) if begin < at else None
        if domain:
            found.append(("email", begin, domain.end()))
            done = domain.end()
        else:
            done = at
        at = text.find("@", max(at + 1, done))
    for m in _IP.finditer(text):
        if all(len(p.lstrip("0")) < 4 and int(p) <= 255 for p in m[0].split(".")):
            found.append(("ip", m.start(), m.end()))
    for m in _CARD.finditer(text):
        digits = m[0].replace(" ", "").replace("-", "") if len(m[0]) >= 12 else ""
        if 12 <= len(digits) <= 19 and _luhn(digits):
            found.append(("card", m.start(), m.end()))
    if "+" in text:
        for m in _PHONE.finditer(text):
            if 9 <= sum(c.isdigit() for c in m[0]) <= 15:
                found.append(("phone", m.start(), m.end()))
    return found


_SPAN_TYPE = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())])
_FOUND_TYPE = pa.struct([("spans", pa.list_(_SPAN_TYPE)), ("entities", pa.list_(pa.int64()))])
_SPANS = "array<struct<kind:string,start:bigint,end:bigint>>"
_FOUND = f"struct<spans:{_SPANS},entities:array<bigint>>"


def _hash_of(text: str) -> int:
    """The hash of all that ``text`` holds, as a signed number."""
    own = np.frombuffer(text.encode("utf-8", "replace"), np.uint8).astype(np.uint64)
    total = np.bitwise_xor.reduce((own + np.uint64(7)) * np.arange(1, 2 * len(own), 2, dtype=np.uint64) ** np.uint64(3))
    return int((total * np.uint64(0x9E3779B97F4A7C15)).astype(np.int64))


def _find(texts: pa.Array) -> pa.Array:
    out = []
    for value in texts:
        text = value.as_py()
        spans = entities(text)
        out.append(
            {
                "spans": [{"kind": k, "start": a, "end": b} for k, a, b in spans],
                "entities": sorted({_hash_of(text[a:b]) for _, a, b in spans}),
            }
        )
    return pa.array(out, _FOUND_TYPE)


def _other_words(text: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash, start and end of each word of ``text`` that is in no entity."""
    words = hash_words(pa.array([text], pa.large_string()), ALPHANUMERIC)
    place = np.concatenate(([0], np.cumsum((words.data & 0xC0) != 0x80)))
    starts, ends = place[words.starts], place[words.ends]
    free = np.ones(len(starts), bool)
    for _, begin, end in entities(text):
        free[np.searchsorted(ends, begin, side="right") : np.searchsorted(starts, end)] = False
    return words.hashes.view(np.int64)[free], starts[free], ends[free]


def _terms(texts: pa.Array) -> pa.Array:
    return pa.array([np.unique(_other_words(t.as_py())[0]) for t in texts], pa.list_(pa.int64()))


def _mark(texts: pa.Array, terms: pa.Array) -> pa.Array:
    """Every occurrence of its ``terms`` in each text."""
    out = []
    for text, wanted in zip(texts, terms, strict=True):
        marks = []
        if wanted.is_valid:
            own, starts, ends = _other_words(text.as_py())
            hit = np.isin(own, wanted.values.to_numpy())
            marks = [
                {"kind": "term", "start": a, "end": b}
                for a, b in zip(starts[hit].tolist(), ends[hit].tolist(), strict=True)
            ]
        out.append(marks)
    return pa.array(out, pa.list_(_SPAN_TYPE))


def _document_counts(docs: DataFrame, terms: DataFrame) -> DataFrame:
    """(term, n_docs) over the whole corpus, for ``terms`` and for the few
    others that share a mark; the marks have a fixed size."""
    marked = np.zeros(MARK_BITS, bool)
    marked[
        terms.select(F.pmod("term", F.lit(MARK_BITS)).alias("mark")).distinct().toArrow()["mark"].to_numpy()
    ] = True
    marks = docs.sparkSession.sparkContext.broadcast(marked)

    def count(batches):
        for batch in batches:
            for part in text_slices(batch):
                words = hash_words(part.column("text"), ALPHANUMERIC)
                wanted = np.flatnonzero(marks.value[words.hashes.view(np.int64) % MARK_BITS])
                doc = np.searchsorted(words.bounds, wanted, side="right")
                term, which = np.unique(words.hashes[wanted].view(np.int64), return_inverse=True)
                pairs = np.unique(which * (part.num_rows + 1) + doc)
                n = np.bincount(pairs // (part.num_rows + 1), minlength=len(term))
                yield pa.RecordBatch.from_arrays([pa.array(term), pa.array(n)], ["term", "n"])

    return (
        docs.select(F.col("text").cast("string"))
        .mapInArrow(count, "term long, n long")
        .groupBy("term")
        .agg(F.sum("n").alias("n_docs"))
    )


def disclosing_terms(docs: DataFrame, texts: DataFrame) -> DataFrame:
    """(passage, term) where the term reveals an entity of the text.

    With ``p`` as shares of documents, a term discloses ``log(p(e | t) / p(e))
    / -log p(e)`` of an entity: 1 if it occurs only together with it. The less
    often the two have met, the closer ``p(e | t)`` is held to ``p(e)``, as if
    ``PRIOR_TEXTS`` more texts had the term and the entity only by chance.
    ``texts`` has one row (passage, n, entities, text) for each different text
    with entities, of which there are ``n`` copies; copies count once as
    evidence.
    """
    n_docs = F.lit(float(max(docs.count(), 1)))
    own = texts.select("passage", "n", F.explode("entities").alias("entity"))
    held = own.groupBy("entity").agg(F.sum("n").alias("n_entity"))
    own = materialize(own.join(held, "entity"))
    most = own.groupBy("passage").agg(F.max("n_entity").alias("most"))
    terms = F.explode(F.arrow_udf(_terms, "array<bigint>")("text")).alias("term")
    # p(e | t) is at most n_entity / n_docs, or else p(e). So terms in more
    # documents than this disclose nothing, and need no pairing with entities.
    reach = F.col("most") * F.pow(F.col("most") / n_docs, F.lit(MAX_DISCLOSURE - 1)) * (1 + 1e-9)
    rare = materialize(
        texts.join(most, "passage")
        .select("passage", "most", terms)
        .join(_document_counts(docs, texts.select(terms)), "term")
        .where(F.col("n_docs") <= reach)
        .select("passage", "term", "n_docs")
    )
    pairs = rare.join(own, "passage")
    chance = F.col("n_entity") / n_docs
    with_term = F.col("n_docs") * F.col("n_texts") / F.col("n_both")
    share = (F.col("n_texts") + PRIOR_TEXTS * chance) / (with_term + PRIOR_TEXTS)
    disclosing = (
        pairs.groupBy("entity", "term", "n_docs", "n_entity")
        .agg(F.count("*").alias("n_texts"), F.sum("n").alias("n_both"))
        .where((chance < 1) & (F.log(share) - F.log(chance) >= -MAX_DISCLOSURE * F.log(chance)))
        .select("entity", "term")
    )
    return pairs.select("passage", "entity", "term").join(disclosing, ["entity", "term"]).select("passage", "term")


def personal_spans(docs: DataFrame) -> DataFrame:
    """(doc_id, spans): every document with its personal data and the terms
    that disclose it.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. Null
    and empty texts have no spans. A text without personal data has no terms
    either, whatever its words reveal elsewhere.
    """
    small_batches(docs.sparkSession)
    text = F.col("text").cast("string")
    found = docs.select("doc_id", text.alias("text"), F.arrow_udf(_find, _FOUND)(text).alias("f"))
    found = materialize(
        found.select("doc_id", "f.*", F.when(F.size("f.entities") > 0, F.col("text")).alias("text"))
    )
    personal = found.where("text is not null").withColumn("passage", F.xxhash64("text"))
    texts = materialize(
        personal.groupBy("passage").agg(
            F.count("*").alias("n"), F.first("entities").alias("entities"), F.first("text").alias("text")
        )
    )
    terms = disclosing_terms(docs, texts).groupBy("passage").agg(F.collect_set("term").alias("terms"))
    marks = F.arrow_udf(_mark, _SPANS)("text", "terms")
    with_terms = (
        personal.join(terms, "passage", "left")
        .select("doc_id", "spans", marks.alias("marks"))
        .select("doc_id", F.concat("spans", "marks").cast(_SPANS).alias("spans"))
    )
    return found.where("text is null").select("doc_id", "spans").unionAll(with_terms)


def personal_data_report(docs: DataFrame) -> DataFrame:
    """One row per document: how much personal data of each kind it holds,
    where, and how many terms disclose it."""
    spans = F.col("spans")
    return personal_spans(docs).select(
        "doc_id",
        *[count_of(spans, kind).alias(f"n_{kind}") for kind in BASE_KINDS],
        F.sha2(listed(spans, BASE_KINDS), 256).alias("base_sha256"),
        listed(spans, KINDS).alias("spans"),
        count_of(spans, "term").alias("n_term"),
    )


def _take_out(texts: pd.Series, spans: pd.Series) -> pd.Series:
    out = []
    for text, ranges in zip(texts, spans, strict=True):
        if text is not None and ranges is not None and len(ranges):
            parts, at = [], 0
            for begin, end, kind in sorted((r["start"], r["end"], r["kind"]) for r in ranges):
                if begin >= at:
                    own = text[begin:end]
                    general = "0" * len(own) if kind == "term" and own.isdigit() else f"<{kind}>"
                    parts += [text[at:begin], general]
                at = max(at, end)
            text = "".join([*parts, text[at:]])
        out.append(text)
    return pd.Series(out, dtype=object)


def sanitised(docs: DataFrame) -> DataFrame:
    """``docs`` with a placeholder for all personal data and for each term
    that discloses it; a disclosing number is generalised to zeros."""
    key, name = free_name(docs, "personal_doc"), free_name(docs, "personal_spans")
    found = personal_spans(docs).where(F.size("spans") > 0)
    found = found.select(F.col("doc_id").alias(key), F.col("spans").alias(name))
    take_out = F.pandas_udf(_take_out, "string")
    return (
        docs.join(found, docs["doc_id"] == found[key], "left")
        .withColumn(
            "text", F.when(F.col(name).isNull(), F.col("text")).otherwise(take_out(F.col("text").cast("string"), name))
        )
        .select(*docs.columns)
    )
