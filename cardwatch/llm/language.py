"""Language of texts by Bayesian fusion of several kinds of evidence.

For each language the text's likelihood under a byte-trigram model is multiplied by the
likelihood of the language declared in the markup, that of the address suffix, and the prior of
the host.  The last three come from grouped sums over all rows of what the texts alone say.  A
host's prior is smoothed towards its domain's, and that towards the whole table's.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cardwatch.llm.features import summed, trigrams
from cardwatch.llm.tokens import forget_encoders
from cardwatch.session import materialize, ship_package, small_text_batches
from cardwatch.sources.tables import read_table

BITS = 14
#: About so many rows of each declared language, chosen by a hash, teach the text model; all rows of a rarer one.
SAMPLE_ROWS = 1_500
#: The name for text that is in none of the languages.
UNKNOWN = "und"
#: A text counts as at most so many independent trigrams, since neighbours overlap.
MOST_EVIDENCE = 60
#: Rows that a smoothed share weighs as much as.
SMOOTHING = 20.0


def text_model(rows: DataFrame) -> tuple[list[str], np.ndarray]:
    """Learn from ``rows`` (id, text, declared): languages, and log-probabilities by trigram and language.

    Every language declared for a text is known, however rare; a bounded sample of each one's texts is read.
    The last column, for unknown languages, gives every trigram the same probability.
    """
    place = F.pmod(F.xxhash64("id", "text"), F.lit(1 << 40))
    labelled = rows.where("declared is not null and text is not null").withColumn("place", place)
    found = labelled.groupBy("declared").agg(F.count("*").alias("n"), F.min("place").alias("first")).collect()
    # Up to the first place at least, so that no language is without a text.
    last = [(r["declared"], max(r["first"], (SAMPLE_ROWS << 40) // r["n"])) for r in found]
    last = rows.sparkSession.createDataFrame(last, "declared string, last long")
    sample = labelled.join(F.broadcast(last), "declared").where("place <= last").select("declared", "text")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            for name, found in zip(batch["declared"].to_pylist(), trigrams(batch["text"], BITS)):
                totals.setdefault(name, np.zeros(1 << BITS, np.int64))
                totals[name] += np.bincount(found, minlength=1 << BITS)
        yield pa.RecordBatch.from_pydict({"declared": pa.array(list(totals), pa.string()), "counts": pa.array([t.tobytes() for t in totals.values()], pa.binary())})

    totals: dict[str, np.ndarray] = {}
    for row in sample.repartition(8).mapInArrow(count, "declared string, counts binary").toLocalIterator():
        totals[row["declared"]] = totals.get(row["declared"], 0) + np.frombuffer(row["counts"], np.int64)
    names = sorted(totals)
    counts = np.array([totals[n] for n in names] or np.empty((0, 1 << BITS))) + 0.05
    logs = np.log(counts / counts.sum(axis=1, keepdims=True))
    return [*names, UNKNOWN], np.vstack([logs, np.full((1, 1 << BITS), -BITS * np.log(2))]).T.astype(np.float32)


def _shares(scored: DataFrame, by: list[str], n: int) -> DataFrame:
    """Number of rows, and what of it falls to each of the ``n`` languages."""
    sums = scored.groupBy(*by).agg(F.count("*").alias("rows"), *[F.sum(F.col("p")[i]).alias(f"n{i}") for i in range(n)])
    return sums.select(*by, "rows", F.array(*[f"n{i}" for i in range(n)]).alias("counts"))


def identify(rows: DataFrame, text: Column, declared: Column, suffix: Column, host: Column, domain: Column) -> DataFrame:
    """Identify the language of each of ``rows`` (id first) from its text and the four other columns, any of them null.

    Returns the id, language, probability and kept: whether the text is, more likely than not, in one of
    the declared languages.  A missing piece of evidence changes nothing; a row without text keeps what
    the others say, and is not kept.  Repeated rows count each.
    """
    ship_package(rows.sparkSession)
    small_text_batches(rows.sparkSession)
    first = rows.columns[0]
    given = rows.select(F.col(first).alias("id"), text.alias("text"), F.lower(declared).alias("declared"), suffix.alias("suffix"), host.alias("host"), domain.alias("domain"))
    names, model = text_model(given)
    n = len(names)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        forget_encoders()
        for batch in batches:
            logs = []
            for found in trigrams(batch["text"], BITS):
                mean = summed(model, found) / max(1, len(found))
                logs.append((mean - mean.max()) * min(len(found), MOST_EVIDENCE))
            weights = np.exp(np.array(logs).reshape(-1, n))
            columns = {c: batch[c] for c in ("id", "declared", "suffix", "host", "domain")}
            has_text = pa.compute.greater(pa.compute.binary_length(batch["text"]), 0).fill_null(False)
            yield pa.RecordBatch.from_pydict({**columns, "has_text": has_text, "p": pa.array(list(weights / weights.sum(axis=1, keepdims=True)), pa.list_(pa.float64()))})

    kind = given.schema["id"].dataType.simpleString()
    types = f"id {kind}, declared string, suffix string, host string, domain string, has_text boolean, p array<double>"
    scored = materialize(rows.sparkSession, given.mapInArrow(score, types), "language_scores")
    texts = scored.where("has_text")
    whole = _shares(texts, [], n).first()
    totals = [t or 0.0 for t in whole["counts"]]
    overall = F.lit([(t + 1) / (sum(totals) + n) for t in totals])
    ones = F.lit([1.0] * n)

    smoothed = lambda prior: F.zip_with("counts", prior, lambda c, p: (c + SMOOTHING * p) / (F.col("rows") + SMOOTHING))
    domains = _shares(texts.where("domain is not null"), ["domain"], n).select("domain", smoothed(overall).alias("of_domain"))
    hosts = _shares(texts.where("host is not null"), ["host", "domain"], n).join(domains, "domain", "left")
    hosts = hosts.select("host", F.col("domain").alias("of"), smoothed(F.coalesce("of_domain", overall)).alias("prior"))

    def likelihood(of: str) -> DataFrame:
        """How often texts of each language come with a value of the column, smoothed to its overall share."""
        share = F.col("rows") / F.lit(max(1.0, sum(totals)))
        each = F.zip_with("counts", F.lit(totals), lambda c, t: (c + SMOOTHING * share) / (t + SMOOTHING))
        return _shares(texts.where(F.col(of).isNotNull()), [of], n).select(of, each.alias(f"by_{of}"))

    fused = (
        scored.join(likelihood("declared"), "declared", "left").join(likelihood("suffix"), "suffix", "left")
        .join(hosts, (scored["host"] == hosts["host"]) & scored["domain"].eqNullSafe(hosts["of"]), "left")
    )
    odds = F.transform(F.when(F.col("has_text"), F.col("p")).otherwise(ones), lambda p: p + 1e-9)
    for evidence in (F.coalesce("by_declared", ones), F.coalesce("by_suffix", ones), F.coalesce("prior", overall)):
        odds = F.zip_with(odds, evidence, lambda a, b: a * b)
    ranked = F.array_max(F.zip_with("odds", F.lit(names), lambda o, name: F.struct(o.alias("odds"), name.alias("language"))))
    out = fused.select(F.col("id").alias(first), "has_text", odds.alias("odds"))
    out = out.select(first, "has_text", ranked.alias("best"), F.aggregate("odds", F.lit(0.0), lambda a, o: a + o).alias("all"))
    probability = F.col("best.odds") / F.col("all")
    kept = F.col("has_text") & (F.col("best.language") != UNKNOWN) & (probability > 0.5)
    return out.select(first, F.col("best.language").alias("language"), probability.alias("probability"), kept.alias("kept"))


def address_parts(url: Column) -> tuple[Column, Column, Column]:
    """Suffix, host and domain (the last two labels) of an address."""
    host = F.lower(F.regexp_extract(url, r"^[a-zA-Z][a-zA-Z0-9+.-]*://(?:[^/@?#]*@)?([^/:?#]+)", 1))
    host = F.when(host != "", host)
    return F.substring_index(host, ".", -1), host, F.substring_index(host, ".", -2)


def identify_pages(pages: DataFrame) -> DataFrame:
    """Language of web ``pages`` (page_id, url, html), from the text without tags, the html tag's language and the address."""
    text = F.regexp_replace("html", r"(?is)<(script|style)\b.*?</\1\s*>|<!--.*?-->|<[^>]*>", " ")
    declared = F.regexp_extract("html", r"(?is)<html\b[^>]*?\slang\s*=\s*[\"']?([a-z]+)", 1)
    return identify(pages, text, F.when(declared != "", declared), *address_parts(F.col("url")))


def identify_documents(docs: DataFrame) -> DataFrame:
    """Language of ``docs`` (doc_id, text, lang, source): lang is the declared language, source the host."""
    nothing = F.lit(None).cast("string")
    return identify(docs, F.col("text"), F.col("lang"), nothing, F.col("source"), nothing)


def corpus_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document and every web page, and whether to keep it.

    A document's row has its doc_id and no page_id, a page's row the other way round.
    """
    documents = identify_documents(read_table(spark, data_dir, "documents"))
    pages = identify_pages(read_table(spark, data_dir, "pages"))
    found = documents.unionByName(pages, allowMissingColumns=True)
    return found.select("doc_id", "page_id", "language", "probability", "kept")
