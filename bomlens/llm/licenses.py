"""License detection with ordered signature rules.

Every licence has signatures of three strengths: an SPDX tag, a grant
("licensed under the ..."), and the bare name. Each signature has keywords of
which its every match holds one, and a text is checked only against signatures
with a keyword that it holds. Detections can overlap,
as "GNU General Public License" holds the name of a shorter licence; one that
lies inside another of equal or higher priority is suppressed.

Everything is row-local column work: no shuffle, no Python on the executors.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Phrases every scan looks for, with their labels.
PHRASES = (("mit license", "mit"), ("apache license", "apache"), ("general public license", "gpl"))

#: label, words of which every match of the name holds one, SPDX identifier, name. Signatures are
#: matched against lower-case words joined by single spaces, so "2.0" is "2 0".
LICENSES = (
    ("0bsd", "bsd|0bsd", "0bsd", "(?:bsd zero clause|zero clause bsd|0bsd)"),
    ("afl-3.0", "academic", "afl 3 0", "academic free licen[cs]e(?: v(?:ersion)? ?3(?: 0)?)?"),
    ("agpl-3.0", "affero", "agpl 3 0(?: only| or later)?", "(?:gnu )?affero general public licen[cs]e(?: v(?:ersion)? ?3(?: 0)?)?"),
    ("agpl-3.0", "agpl|agplv|agpl3|agplv3", "agpl 3 0(?: only| or later)?", "(?:gnu )?agpl ?v?3?(?: 0)?"),
    ("apache-1.1", "apache", "apache 1 1", "apache (?:software )?licen[cs]e v(?:ersion)? ?1 1"),
    ("apache-2.0", "apache", "apache 2 0", "(?:apache (?:software )?licen[cs]e (?:v(?:ersion)? ?)?2(?: 0)?|apache (?:v(?:ersion)? ?)?2(?: 0)? licen[cs]e|apache (?:v(?:ersion)? ?)?2 0)"),
    ("apsl-2.0", "apple", "apsl 2 0", "apple public source licen[cs]e"),
    ("artistic-1.0", "artistic", "artistic 1 0(?: perl)?", "artistic licen[cs]e 1 0"),
    ("artistic-2.0", "artistic", "artistic 2 0", "artistic licen[cs]e(?: v(?:ersion)?)? ?2(?: 0)?"),
    ("beerware", "beer|beerware", "beerware", "beer ?ware licen[cs]e"),
    ("bsd-2-clause", "bsd|freebsd", "bsd 2 clause", "(?:simplified bsd|freebsd|2 clause bsd|bsd 2 clause)(?: licen[cs]e)?"),
    ("bsd-3-clause", "bsd", "bsd 3 clause", "(?:new bsd|modified bsd|revised bsd|3 clause bsd|bsd 3 clause)(?: licen[cs]e)?"),
    ("bsd-4-clause", "bsd", "bsd 4 clause", "(?:original bsd|4 clause bsd|bsd 4 clause)(?: licen[cs]e)?"),
    ("bsl-1.0", "boost", "bsl 1 0", "boost software licen[cs]e"),
    ("busl-1.1", "business", "busl 1 1", "business source licen[cs]e"),
    ("cc0-1.0", "cc0", "cc0 1 0", "cc0(?: 1 0)?(?: universal)?"),
    ("cc-by", "cc", "cc by [1-4] [05]", "cc by(?: [1-4] [05])?"),
    ("cc-by", "creative", "cc by [1-4] [05]", "creative commons attribution(?: [1-4] [05])?"),
    ("cc-by-sa", "cc", "cc by sa [1-4] [05]", "cc by sa(?: [1-4] [05])?"),
    ("cc-by-sa", "creative", "cc by sa [1-4] [05]", "creative commons attribution share ?alike(?: [1-4] [05])?"),
    ("cc-by-nd", "cc", "cc by nd [1-4] [05]", "cc by nd(?: [1-4] [05])?"),
    ("cc-by-nd", "creative", "cc by nd [1-4] [05]", "creative commons attribution no ?deriv(?:ative)?s(?: [1-4] [05])?"),
    ("cc-by-nc", "cc", "cc by nc [1-4] [05]", "cc by nc(?: [1-4] [05])?"),
    ("cc-by-nc", "creative", "cc by nc [1-4] [05]", "creative commons attribution non ?commercial(?: [1-4] [05])?"),
    ("cc-by-nc-sa", "cc", "cc by nc sa [1-4] [05]", "cc by nc sa(?: [1-4] [05])?"),
    ("cc-by-nc-sa", "creative", "cc by nc sa [1-4] [05]", "creative commons attribution non ?commercial share ?alike(?: [1-4] [05])?"),
    ("cc-by-nc-nd", "cc", "cc by nc nd [1-4] [05]", "cc by nc nd(?: [1-4] [05])?"),
    ("cc-by-nc-nd", "creative", "cc by nc nd [1-4] [05]", "creative commons attribution non ?commercial no ?deriv(?:ative)?s(?: [1-4] [05])?"),
    ("cddl-1.0", "cddl", "cddl 1 [01]", "cddl(?: 1 [01])?"),
    ("cddl-1.0", "distribution", "cddl 1 [01]", "common development and distribution licen[cs]e"),
    ("cecill-2.1", "cecill", "cecill 2 [01]", "cecill(?: free software)?(?: licen[cs]e)?"),
    ("cpal-1.0", "attribution", "cpal 1 0", "common public attribution licen[cs]e"),
    ("cpl-1.0", "common", "cpl 1 0", "common public licen[cs]e"),
    ("ecl-2.0", "educational", "ecl 2 0", "educational community licen[cs]e"),
    ("elastic-2.0", "elastic", "elastic 2 0", "elastic licen[cs]e(?: v?2(?: 0)?)?"),
    ("epl-1.0", "eclipse", "epl 1 0", "eclipse public licen[cs]e(?: v(?:ersion)?)? ?1(?: 0)?"),
    ("epl-2.0", "eclipse", "epl 2 0", "eclipse public licen[cs]e(?: v(?:ersion)?)? ?2(?: 0)?"),
    ("eupl-1.2", "european", "eupl 1 [12]", "european union public licen[cs]e"),
    ("gfdl-1.3", "documentation", "gfdl 1 [123](?: only| or later)?", "gnu free documentation licen[cs]e"),
    ("gpl-1.0", "gnu", "gpl 1 0(?: only| or later)?", "gnu general public licen[cs]e v(?:ersion)? ?1(?: 0)?"),
    ("gpl-2.0", "gnu", "gpl 2 0(?: only| or later)?", "gnu general public licen[cs]e v(?:ersion)? ?2(?: 0)?"),
    ("gpl-2.0", "gplv2", "gpl 2 0(?: only| or later)?", "(?:gnu )?gplv2"),
    ("gpl-3.0", "gnu", "gpl 3 0(?: only| or later)?", "gnu general public licen[cs]e v(?:ersion)? ?3(?: 0)?"),
    ("gpl-3.0", "gplv3", "gpl 3 0(?: only| or later)?", "(?:gnu )?gplv3"),
    ("gpl", "gpl", "gpl", "(?:gnu )?gpl(?: v?[123](?: 0)?)?"),
    ("gpl", "gnu", "gpl", "gnu general public licen[cs]e"),
    ("hpnd", "historical", "hpnd", "historical permission notice and disclaimer"),
    ("ipl-1.0", "ibm", "ipl 1 0", "ibm public licen[cs]e"),
    ("isc", "isc", "isc", "isc licen[cs]e"),
    ("jslint", "jslint", "json", "jslint licen[cs]e"),
    ("lgpl-2.1", "lesser", "lgpl 2 1(?: only| or later)?", "(?:gnu )?lesser general public licen[cs]e v(?:ersion)? ?2 1"),
    ("lgpl-3.0", "lesser", "lgpl 3 0(?: only| or later)?", "(?:gnu )?lesser general public licen[cs]e v(?:ersion)? ?3(?: 0)?"),
    ("lgpl", "lesser", "lgpl", "(?:gnu )?lesser general public licen[cs]e"),
    ("lgpl", "library", "lgpl 2 0(?: only| or later)?", "gnu library general public licen[cs]e"),
    ("lgpl", "lgpl", "lgpl", "(?:gnu )?lgpl(?: v?[23](?: [01])?)?"),
    ("lppl-1.3c", "latex", "lppl 1 3c?", "latex project public licen[cs]e"),
    ("mit", "mit", "mit", "mit(?: x11)? licen[cs]e"),
    ("mit", "expat", "mit", "expat licen[cs]e"),
    ("mit-0", "attribution", "mit 0", "mit no attribution"),
    ("mpl-1.1", "mozilla", "mpl 1 1", "mozilla public licen[cs]e v(?:ersion)? ?1 1"),
    ("mpl-2.0", "mozilla", "mpl 2 0", "mozilla public licen[cs]e(?: v(?:ersion)?)?(?: ?2(?: 0)?)?"),
    ("ms-pl", "microsoft", "ms pl", "microsoft public licen[cs]e"),
    ("ms-rl", "reciprocal", "ms rl", "microsoft reciprocal licen[cs]e"),
    ("ncsa", "illinois", "ncsa", "(?:university of )?illinois(?: ncsa)? open source licen[cs]e"),
    ("npl-1.1", "netscape", "npl 1 [01]", "netscape public licen[cs]e"),
    ("odbl-1.0", "database", "odbl 1 0", "open (?:data commons open )?database licen[cs]e"),
    ("odc-by-1.0", "commons", "odc by 1 0", "open data commons attribution licen[cs]e"),
    ("ofl-1.1", "font", "ofl 1 1", "(?:sil )?open font licen[cs]e"),
    ("openssl", "openssl", "openssl", "openssl licen[cs]e"),
    ("osl-3.0", "open", "osl 3 0", "open software licen[cs]e"),
    ("pddl-1.0", "dedication", "pddl 1 0", "public domain dedication and licen[cs]e"),
    ("php-3.01", "php", "php 3 01?", "php licen[cs]e"),
    ("postgresql", "postgresql", "postgresql", "postgresql licen[cs]e"),
    ("psf-2.0", "python", "(?:psf|python) 2 0", "python software foundation licen[cs]e"),
    ("public-domain", "domain", "licenseref public domain", "public domain"),
    ("qpl-1.0", "q|qt", "qpl 1 0", "q(?:t)? public licen[cs]e"),
    ("ruby", "ruby", "ruby", "ruby licen[cs]e"),
    ("sleepycat", "sleepycat", "sleepycat", "sleepycat licen[cs]e"),
    ("sspl-1.0", "server", "sspl 1 0", "server side public licen[cs]e"),
    ("unicode", "unicode", "unicode (?:dfs 201[56]|3 0)", "unicode licen[cs]e"),
    ("unlicense", "unlicense", "unlicense", "unlicense"),
    ("upl-1.0", "universal", "upl 1 0", "universal permissive licen[cs]e"),
    ("vim", "vim", "vim", "vim licen[cs]e"),
    ("w3c", "w3c", "w3c", "w3c(?: software notice and)? licen[cs]e"),
    ("wtfpl", "wtfpl", "wtfpl", "wtfpl"),
    ("zlib", "zlib", "zlib", "zlib(?: libpng)? licen[cs]e"),
    ("zpl-2.1", "zope", "zpl 2 [01]", "zope public licen[cs]e"),
)
#: The forms of a signature, strongest first, and how sure each makes us.
FORMS = (
    ("spdx licen[cs]e identifier {spdx}", 1.0),
    (
        "(?:licen[cs]ed|released|distributed|available|published|provided) under (?:the )?"
        "(?:terms of )?(?:the )?{name}",
        0.9,
    ),
    ("{name}", 0.6),
)


def _first_words(pattern: str) -> str:
    """What a match of ``pattern`` can begin with, joined by bars."""
    return re.match(r"(?:\(\?:)?([a-z0-9|]+)", pattern)[1]


RULES = tuple(
    (
        label,
        tuple((_first_words(spdx) if "{spdx}" in form else keywords).split("|")),
        priority,
        f" {form.format(spdx=spdx, name=name)}(?![^ ])",
    )
    for label, keywords, spdx, name in LICENSES
    for priority, (form, _) in enumerate(FORMS)
)
#: No signature matches a text without one of these.
HINTS = r" (?:licen[cs]|spdx|under |unlicen|gpl|lgpl|agpl|cc0|cc by|cddl|cecill|wtfpl|public domain|creative commons|mit no|historical permission|bsd|0bsd|freebsd|apache)"

_SEPARATORS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
_SPAN = "struct<start:bigint,minus_end:bigint,priority:int,label:string>"


def _blanks(text: Column) -> Column:
    return (F.length(text) - F.length(F.replace(text, F.lit(" "), F.lit("")))).cast("long")


def _spans(words: Column, pattern: Column, priority: Column, label: Column) -> Column:
    """The word ranges of all matches; a match begins with a blank, so the
    blanks before it count the words before it."""
    cut = F.arrays_zip(
        F.split(words, pattern).alias("before"), F.regexp_extract_all(words, pattern, F.lit(0)).alias("own")
    )
    widths = F.transform(
        F.filter(cut, lambda z: z["own"].isNotNull()),
        lambda z: F.struct(_blanks(z["before"]).alias("before"), _blanks(z["own"]).alias("own")),
    )
    start = F.struct(
        F.lit(0).cast("long").alias("at"), F.array().cast(f"array<{_SPAN}>").alias("out")
    )

    def add(state: Column, width: Column) -> Column:
        begin = state["at"] + width["before"]
        end = begin + width["own"]
        span = F.struct(
            begin.alias("start"), (-end).alias("minus_end"), priority.alias("priority"), label.alias("label")
        )
        return F.struct(end.alias("at"), F.concat(state["out"], F.array(span)).alias("out"))

    return F.aggregate(widths, start, add, lambda state: state["out"])


def _unsuppressed(spans: Column) -> Column:
    """The spans, less those inside another of equal or higher priority.

    In order of start and falling end, a span lies inside an earlier one just
    if that one ends no earlier, so the farthest end per priority is enough.
    """
    tiers = range(len(FORMS))
    start = F.struct(
        *[F.lit(0).cast("long").alias(f"far{t}") for t in tiers],
        F.array().cast(f"array<{_SPAN}>").alias("out"),
    )

    def add(state: Column, span: Column) -> Column:
        end = -span["minus_end"]
        inside = F.lit(False)
        for t in tiers:
            inside = inside | ((span["priority"] >= t) & (state[f"far{t}"] >= end))
        return F.struct(
            *[
                F.when(span["priority"] == t, F.greatest(state[f"far{t}"], end))
                .otherwise(state[f"far{t}"])
                .alias(f"far{t}")
                for t in tiers
            ],
            F.when(inside, state["out"]).otherwise(F.concat(state["out"], F.array(span))).alias("out"),
        )

    return F.aggregate(F.sort_array(spans), start, add, lambda state: state["out"])


def detect_licenses(docs: DataFrame) -> DataFrame:
    """One row per document with its licence detections.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.
    Returns doc_id, n_words, n_base, first_word, last_word (the places of
    ``PHRASES``: their number, smallest and largest first word, null if there
    are none), base_labels and labels (distinct, sorted, comma-joined),
    score (0 without any detection) and detections (word ranges, end
    exclusive). Null, empty and wordless texts have no words and no labels.
    """
    none = F.array().cast(f"array<{_SPAN}>")
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    plain = docs.select("doc_id", F.trim(F.regexp_replace(text, _SEPARATORS, " ")).alias("plain"))
    lowered = plain.select(
        "doc_id",
        F.when(F.col("plain") == "", "").otherwise(F.concat(F.lit(" "), F.lower("plain"))).alias("words"),
    )
    words = F.col("words")
    keywords = "|".join(sorted({k for r in RULES for k in r[1]}))
    gated = lowered.select(
        "doc_id",
        "words",
        F.when(
            words.rlike(HINTS),
            F.array_distinct(F.regexp_extract_all(words, F.lit(rf" ({keywords})(?![^ ])"), F.lit(1))),
        )
        .otherwise(F.array().cast("array<string>"))
        .alias("keywords"),
    )
    phrases = F.concat(
        *[
            _spans(words, F.lit(f" {phrase}(?![^ ])"), F.lit(len(FORMS) - 1), F.lit(label))
            for phrase, label in PHRASES
        ]
    )
    rules = F.array(
        *[
            F.struct(
                F.lit(label).alias("label"),
                F.array(*[F.lit(k) for k in own_keywords]).alias("keywords"),
                F.lit(priority).alias("priority"),
                F.lit(pattern).alias("pattern"),
            )
            for label, own_keywords, priority, pattern in RULES
        ]
    )
    own = F.filter(rules, lambda r: F.arrays_overlap("keywords", r["keywords"]))
    found = F.flatten(
        F.transform(own, lambda r: _spans(words, r["pattern"], r["priority"], r["label"]))
    )
    detected = gated.select(
        "doc_id",
        _blanks(words).alias("n_words"),
        F.when(words.contains(" license"), phrases).otherwise(none).alias("base"),
        F.when(F.size("keywords") > 0, found).otherwise(none).alias("found"),
    )
    kept = detected.select("doc_id", "n_words", "base", _unsuppressed(F.col("found")).alias("kept"))
    labels = lambda spans: F.transform(spans, lambda s: s["label"])
    starts = F.transform("base", lambda s: s["start"])
    sure = F.transform(
        F.concat("kept", "base"),
        lambda s: F.element_at(F.array(*[F.lit(c) for _, c in FORMS]), s["priority"] + 1),
    )
    joined = lambda names: F.array_join(F.array_sort(F.array_distinct(names)), ",")
    return kept.select(
        "doc_id",
        "n_words",
        F.size("base").cast("long").alias("n_base"),
        F.array_min(starts).alias("first_word"),
        F.array_max(starts).alias("last_word"),
        joined(labels(F.col("base"))).alias("base_labels"),
        joined(F.concat(labels(F.col("base")), labels(F.col("kept")))).alias("labels"),
        F.coalesce(F.array_max(sure), F.lit(0.0)).alias("score"),
        F.transform(
            "kept",
            lambda s: F.struct(s["start"].alias("start"), (-s["minus_end"]).alias("end"), s["label"].alias("label")),
        ).alias("detections"),
    )
