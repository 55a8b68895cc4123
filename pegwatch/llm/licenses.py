"""Find licence statements in texts with ordered signatures, as plain column expressions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pegwatch.llm.license_rules import HINTS, SIGNATURES, Signature
from pegwatch.llm.native import count_matches, let

_BETWEEN = r"\x00-\x2F\x3A-\x60\x7B-\x7F"  # what is no word once A-Z are lower case
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
PHRASES = {"mit": "mit license", "apache": "apache license", "gpl": "general public license"}
PLACES = "array<struct<label:string,start:bigint,stop:bigint,score:double>>"


def _numbered(words: Column) -> Column:
    """``0:first 1:second ...``, so that a match tells where it stands."""
    named = F.transform(F.split(words, " "), lambda word, i: F.concat(i.cast("string"), F.lit(":"), word))
    return F.array_join(named, " ")


def _pattern(words: str) -> str:
    # Optional words carry their space inside the group, so each space leads to the next word's number.
    return r"(?<![^ ])\d+:(?:" + words.replace(" ", r" \d+:") + r")(?= |\z)"


def _places(rules: tuple[Signature, ...], words: Column, numbered: Column) -> Column:
    """Each match of each rule whose keyword occurs, by start, then the longest, then the first rule."""
    table = F.array(
        *[
            F.struct(F.lit(i).alias("rank"), F.lit(r.label).alias("label"), F.lit(r.keyword).alias("keyword"),
                     F.lit(_pattern(r.pattern)).alias("pattern"), F.lit(r.score).alias("score"))
            for i, r in enumerate(rules)
        ]
    )

    def place(match: Column, rule: Column) -> Column:
        start = F.substring_index(match, ":", 1).cast("bigint")
        stop = F.substring_index(F.substring_index(match, " ", -1), ":", 1).cast("bigint") + 1
        return F.struct(
            start.alias("start"), (-stop).alias("before"), rule["rank"].alias("rank"), rule["label"].alias("label"), rule["score"].alias("score")
        )

    near = F.filter(table, lambda rule: F.contains(words, rule["keyword"]))
    found = F.transform(
        near, lambda rule: F.transform(F.regexp_extract_all(numbered, rule["pattern"], 0), lambda match: place(match, rule))
    )
    return F.array_sort(F.flatten(found))


def _uncontained(places: Column) -> Column:
    """Leave out every place that lies within an earlier one of the sorted array."""
    empty = F.struct(F.lit(0).cast("bigint").alias("reach"), F.array().cast(PLACES).alias("kept"))

    def add(state: Column, place: Column) -> Column:
        stop = -place["before"]
        kept = F.struct(place["label"].alias("label"), place["start"].alias("start"), stop.alias("stop"), place["score"].alias("score"))
        both = F.struct(stop.alias("reach"), F.concat(state["kept"], F.array(kept)).cast(PLACES).alias("kept"))
        return F.when(stop > state["reach"], both).otherwise(state)

    return F.aggregate(places, empty, add, lambda state: state["kept"])


def scan_licenses(documents: DataFrame, text: str = "text") -> DataFrame:
    """Add ``n_words``, ``phrases`` and ``detections`` to each row; columns of these names are replaced.

    ``phrases`` holds all places of the plain :data:`PHRASES`; ``detections`` the places of the signatures that lie in
    no other one's. Places count words from 0, end exclusive. NULL and empty texts have no words and no places.
    """
    documents = documents.drop("n_words", "phrases", "detections")
    source = F.col(text)
    hinted = F.lower(source).rlike("|".join(HINTS).replace(" ", f"[{_BETWEEN}]+"))
    words = F.trim(F.regexp_replace(F.translate(source, _UPPER, _LOWER), f"[{_BETWEEN}]+", " "))
    plain = tuple(Signature(label, phrase, phrase, 0.5) for label, phrase in PHRASES.items())

    def scan(words: Column) -> Column:
        return let(
            _numbered(words),
            lambda numbered: F.struct(
                F.transform(
                    _places(plain, words, numbered),
                    lambda p: F.struct(p["label"].alias("label"), p["start"].alias("start"), (-p["before"]).alias("stop"), p["score"].alias("score")),
                ).cast(PLACES).alias("phrases"),
                _uncontained(_places(SIGNATURES, words, numbered)).alias("detections"),
            ),
        )

    scanned = documents.withColumns(
        {"n_words": count_matches(source, r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"), "_found": F.when(hinted, let(words, scan))}
    )
    return scanned.withColumns(
        {name: F.coalesce(F.col(f"_found.{name}"), F.array().cast(PLACES)) for name in ("phrases", "detections")}
    ).drop("_found")
