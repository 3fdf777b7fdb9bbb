"""Identify the language of web pages from several kinds of evidence at once.

The likelihood of the main text under byte n-gram models is combined by Bayes' rule with the language that
the markup declares, with the country suffix of the address, and with a prior of the host. Host priors come
from grouped aggregation of what the other evidence says of its pages, smoothed towards the prior of the
domain, and that towards the prior of all pages, so a host with few pages says little.
"""

from __future__ import annotations

from urllib.parse import urlsplit

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cairn.llm.extraction import text_and_language
from cairn.llm.tallies import merged_array
from cairn.llm.words import mix, utf8_column
from cairn.session import scratch_path

_BUCKETS = 1 << 16
TRAINING_TEXTS = 20_000
# Main languages of country suffixes.
SUFFIX_LANGUAGES = {"ar": "es", "at": "de", "au": "en", "br": "pt", "cl": "es", "co": "es", "de": "de", "es": "es",
                    "fr": "fr", "ie": "en", "it": "it", "jp": "ja", "mx": "es", "nl": "nl", "nz": "en", "pe": "es",
                    "pl": "pl", "pt": "pt", "ru": "ru", "uk": "en", "us": "en"}
_TRUST_MARKUP, _TRUST_SUFFIX = 0.9, 0.7
_HOST_WEIGHT, _DOMAIN_WEIGHT = 10.0, 20.0
# Neighbouring n-grams overlap, so each counts as a fraction of an independent observation.
_INDEPENDENCE = 0.2


def _ngrams(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashed three-byte sequences of a text column without the case of A-Z, and the row of each."""
    data, at = utf8_column(column)
    if len(data) < 3:
        return np.empty(0, dtype=np.int64), np.empty(0, dtype=np.int64)
    low = data.astype(np.uint64) + np.uint64(32) * ((data >= 65) & (data <= 90))
    grams = mix(low[:-2] | low[1:-1] << np.uint64(8) | low[2:] << np.uint64(16)) % np.uint64(_BUCKETS)
    row = np.repeat(np.arange(len(at) - 1), np.diff(at))
    inside = row[:-2] == row[2:]
    return grams[inside].astype(np.int64), row[:-2][inside]


def train(texts: DataFrame, limit: int = TRAINING_TEXTS) -> tuple[list[str], np.ndarray]:
    """Languages and, per language, log-probabilities of n-grams, from ``texts`` (doc_id, text, lang).

    About ``limit`` texts, chosen by hash, are used; rows without a language are not.
    """
    labelled = texts.where("lang is not null and text is not null")
    sizes = {r.lang: r["count"] for r in labelled.groupBy("lang").count().collect()}
    languages, share = sorted(sizes), min(1.0, limit / max(1, sum(sizes.values())))
    sample = labelled.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < share * (1 << 20)).select("text", "lang")

    def count(batches):
        counts = np.zeros((max(1, len(languages)), _BUCKETS), dtype=np.int64)
        for batch in (b.slice(i, 256) for b in batches for i in range(0, b.num_rows, 256)):
            grams, row = _ngrams(batch["text"])
            known = np.array([languages.index(x) for x in batch["lang"].to_pylist()], dtype=np.int64)
            counts += np.bincount(known[row] * _BUCKETS + grams, minlength=counts.size).reshape(counts.shape)
        return counts

    counts = merged_array(sample, count, np.add) + 0.5
    return languages, np.log(counts / counts.sum(axis=1, keepdims=True))


def _likelihood(named: str | None, languages: list[str], trust: float) -> np.ndarray:
    """Log-likelihood of a hint for each language; a missing or unknown hint says nothing."""
    if named not in languages or len(languages) < 2:
        return np.zeros(len(languages))
    return np.log(np.where(np.array(languages) == named, trust, (1 - trust) / (len(languages) - 1)))


def address_parts(url: str | None) -> tuple[str, str, str]:
    """Host, domain (its last two labels) and suffix of an address; empty if it has none."""
    try:
        host = (urlsplit(url or "").hostname or "").removeprefix("www.")
    except ValueError:
        host = ""
    labels = host.split(".")
    return host, ".".join(labels[-2:]), labels[-1]


def identify(pages: DataFrame, languages: list[str], model: np.ndarray) -> DataFrame:
    """The most probable language of each row of ``pages`` (page_id, url, html).

    Returns page_id, url, lang, probability, declared (by the markup) and host. Pages without text, markup
    language or url rest on what is left, at worst on the share of each language among all pages; ties go to
    the first language in alphabetical order, and without any language lang is null. Repeated rows are returned each.
    """
    spark, root = pages.sparkSession, scratch_path(pages.sparkSession, "languages")
    shared, n = spark.sparkContext.broadcast(model.astype(np.float32)), len(languages)
    kind = pages.schema["page_id"].dataType.simpleString()

    def weigh(batches):
        for batch in (b.slice(i, 256) for b in batches for i in range(0, b.num_rows, 256)):
            texts, declared = zip(*map(text_and_language, batch["html"].to_pylist()))
            grams, row = _ngrams(pa.array(texts, pa.string()))
            text = np.stack([np.bincount(row, shared.value[i][grams], minlength=len(texts)) for i in range(n)], axis=1)
            places = [address_parts(url) for url in batch["url"].to_pylist()]
            logs = text * _INDEPENDENCE + [
                _likelihood(d, languages, _TRUST_MARKUP) + _likelihood(SUFFIX_LANGUAGES.get(s), languages, _TRUST_SUFFIX)
                for d, (_, _, s) in zip(declared, places)]
            logs -= logs.max(axis=1, keepdims=True)
            share = np.exp(logs) / np.exp(logs).sum(axis=1, keepdims=True)
            yield pa.RecordBatch.from_pydict({
                "page_id": batch["page_id"], "url": batch["url"], "declared": pa.array(declared, pa.string()),
                "host": pa.array([p[0] for p in places]), "domain": pa.array([p[1] for p in places]),
                "logs": pa.array(list(logs), pa.list_(pa.float64())), "share": pa.array(list(share), pa.list_(pa.float64()))})

    if not n:
        return pages.select("page_id", "url", F.lit(None).cast("string").alias("lang"), F.lit(None).cast("double").alias("probability"),
                            F.lit(None).cast("string").alias("declared"), F.lit(None).cast("string").alias("host"))
    (pages.select("page_id", "url", "html").mapInArrow(weigh, f"page_id {kind}, url string, declared string, host string, "
                                                       "domain string, logs array<double>, share array<double>")
     .write.parquet(f"{root}/evidence"))
    evidence = spark.read.parquet(f"{root}/evidence")
    sums = [F.sum(F.col("share")[i]).alias(f"s{i}") for i in range(n)]
    by_host = evidence.where("host <> ''").groupBy("host", "domain").agg(*sums)
    by_domain = by_host.groupBy("domain").agg(*(F.sum(f"s{i}").alias(f"d{i}") for i in range(n)))
    whole = evidence.agg(*sums).first()
    everywhere = [((whole[i] or 0.0) + 1.0) / (sum(x or 0.0 for x in whole) + n) for i in range(n)]

    def smoothed(prefix: str, weight: float, parent: list) -> list:
        total = sum((F.col(f"{prefix}{i}") for i in range(n)), F.lit(weight))
        return [(F.col(f"{prefix}{i}") + weight * parent[i]) / total for i in range(n)]

    domain = smoothed("d", _DOMAIN_WEIGHT, [F.lit(x) for x in everywhere])
    priors = by_host.join(by_domain, "domain").select("host", F.array(*smoothed("s", _HOST_WEIGHT, domain)).alias("prior"))
    priors.write.parquet(f"{root}/priors")
    prior = F.coalesce("prior", F.array(*map(F.lit, everywhere)))
    fused = (evidence.join(spark.read.parquet(f"{root}/priors"), "host", "left")
             .withColumn("p", F.zip_with("logs", prior, lambda log, p: F.exp(log) * p)))
    best = F.array_max("p")
    return fused.select("page_id", "url", F.get(F.array(*map(F.lit, languages)), F.array_position("p", best).cast("int") - 1).alias("lang"),
                        (best / F.aggregate("p", F.lit(0.0), lambda a, x: a + x)).alias("probability"), "declared", "host")
