"""Licence scan of texts by ordered signatures, in column functions only.

A signature runs only on texts that hold its keyword.  Its matches become intervals of words.  A match
that lies inside a match of the same or an earlier kind doesn't count, so "GNU General Public License,
version 3" states that version and no other licence of the family.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cardwatch.llm.license_rules import KINDS, PHRASES
from cardwatch.sources.tables import read_table

#: How sure a phrase is to state the text's licence where no signature matches.
PHRASE_CERTAINTY = 0.7
FOUND = "array<struct<label: string, first_word: int, last_word: int, certainty: double>>"


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` computed once per row however often it is used."""
    return F.transform(F.array(value), use)[0]


def plain_words(text: Column) -> Column:
    """Words in lower case with a space before and after each: runs of letters, digits and characters beyond ASCII."""
    lower = F.translate(F.coalesce(text, F.lit("")), ascii_uppercase, ascii_lowercase)
    return F.concat(F.lit(" "), F.trim(F.regexp_replace(lower, r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+", " ")), F.lit(" "))


def _marked(words: Column, mark: Callable[[Column], Column]) -> Column:
    """Numbers of the words that carry a mark."""
    return F.filter(F.transform(words, lambda w, i: F.when(mark(w), i)), lambda i: i.isNotNull())


def _phrase_starts(words: Column, phrase: str) -> Column:
    """Where the phrase's words stand one after the other, overlapping places included."""
    marked = F.split(F.trim(F.regexp_replace(words, f"(?<= )(?={re.escape(phrase)} )", "<")), " ")
    starts = _marked(marked, lambda w: w.startswith("<"))
    return F.when(words.contains(f" {phrase} "), starts).otherwise(F.array().cast("array<int>"))


def _matches(words: Column, rule: Column) -> Column:
    """A signature's matches, ordered by start, longest first, then by kind and place in the rules."""
    marked = F.regexp_replace(words, rule["pattern"], F.lit("<$0>"))

    def intervals(marked: Column) -> Column:
        starts, ends = _marked(marked, lambda w: w.startswith("<")), _marked(marked, lambda w: w.endswith(">"))
        return F.zip_with(starts, ends, lambda a, b: F.struct(
            a.alias("start"), (-b).alias("minus_end"), rule["kind"].alias("kind"), rule["number"].alias("number"),
            rule["label"].alias("label"), rule["certainty"].alias("certainty"),
        ))

    return _once(F.split(F.trim(marked), " "), intervals)


def _rules(kinds: list) -> Column:
    """All signatures as a constant, grouped by keyword."""
    by_keyword: dict[str, list[Column]] = {}
    for kind, (rules, certainty) in enumerate(kinds):
        for number, (label, keyword, pattern) in enumerate(rules):
            values = {"kind": kind, "number": number, "label": label, "pattern": f"(?<= )(?:{pattern})(?= )", "certainty": certainty}
            by_keyword.setdefault(keyword, []).append(F.struct(*[F.lit(v).alias(k) for k, v in values.items()]))
    return F.array(*[F.struct(F.lit(k).alias("keyword"), F.array(*rules).alias("rules")) for k, rules in by_keyword.items()])


def _outermost(matches: Column, n_kinds: int) -> Column:
    """The first place of each label among sorted matches that lie in no match of the same or an earlier kind."""
    start = F.struct(F.array_repeat(F.lit(-1), n_kinds).alias("reach"), F.array().cast(FOUND).alias("found"))

    def add(state: Column, m: Column) -> Column:
        end = -m["minus_end"]
        inside = F.exists(F.slice(state["reach"], 1, m["kind"] + 1), lambda reached: reached >= end)
        known = inside | F.exists(state["found"], lambda f: f["label"] == m["label"])
        place = F.struct(m["label"].alias("label"), m["start"].alias("first_word"), end.alias("last_word"), m["certainty"].alias("certainty"))
        return F.struct(
            F.transform(state["reach"], lambda reached, k: F.when(k == m["kind"], F.greatest(reached, end)).otherwise(reached)).alias("reach"),
            F.when(known, state["found"]).otherwise(F.concat(state["found"], F.array(place))).alias("found"),
        )

    return F.aggregate(F.array_sort(matches), start, add, lambda state: state["found"])


def scan_licenses(docs: DataFrame, phrases: dict[str, str] = PHRASES, kinds: list = KINDS) -> DataFrame:
    """Find licence statements in ``docs`` (doc_id, text), by ``phrases`` with their labels and by signatures.

    Returns per row doc_id, n_words, n_base (places of phrases), first_word and last_word (the first and last such place,
    words counted from 0; null without one), base_labels and labels (those of the phrases, and of phrases and signatures;
    distinct, sorted, joined by commas), score (how sure the surest match is, 0 without any) and found
    (first place of each signature's label).  A null text is empty.  Rows that repeat an id are rows of their own; other columns are not read.
    """
    by_label = [F.struct(F.lit(label).alias("label"), _phrase_starts(F.col("words"), phrase).alias("starts")) for phrase, label in phrases.items()]
    texts = docs.select("doc_id", plain_words(F.col("text")).alias("words"))
    groups = _once(F.col("words"), lambda words: F.filter(_rules(kinds), lambda g: words.contains(g["keyword"])))
    gated = texts.select(
        "doc_id", "words", F.array(*by_label).alias("places"), F.flatten(F.transform(groups, lambda g: g["rules"])).alias("rules"),
        F.when(F.length("words") == 2, 0).otherwise(F.length("words") - F.length(F.replace("words", F.lit(" "), F.lit(""))) - 1).cast("long").alias("n_words"),
    )
    matches = F.flatten(F.transform("rules", lambda rule: _matches(F.col("words"), rule)))
    found = gated.select(
        "doc_id", "n_words", F.filter("places", lambda p: F.size(p["starts"]) > 0).alias("places"),
        F.when(F.size("rules") > 0, _outermost(matches, len(kinds))).otherwise(F.array().cast(FOUND)).alias("found"),
    )
    starts, base = F.flatten(F.col("places.starts")), F.array_distinct(F.col("places.label"))
    certainty = F.coalesce(F.array_max(F.col("found.certainty")), F.lit(0.0))
    return found.select(
        "doc_id", "n_words", F.size(starts).cast("long").alias("n_base"),
        F.array_min(starts).cast("long").alias("first_word"), F.array_max(starts).cast("long").alias("last_word"),
        F.concat_ws(",", F.array_sort(base)).alias("base_labels"),
        F.concat_ws(",", F.array_sort(F.array_union(base, F.col("found.label")))).alias("labels"),
        F.greatest(certainty, F.when(F.size("places") > 0, PHRASE_CERTAINTY).otherwise(0.0)).alias("score"),
        "found",
    )


def licensed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence statements in all documents."""
    return scan_licenses(read_table(spark, data_dir, "documents"))
