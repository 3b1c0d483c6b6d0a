"""Language identification of web pages by Bayesian fusion of four kinds of evidence.

- the page's visible text: naive Bayes likelihoods of its character trigrams;
- the language its markup declares (``<html lang=...>``);
- the suffix of its address (``.de``, ``.com``);
- its host: the languages of the host's other pages, smoothed by those of its domain, which
  are smoothed by those of all pages.

How far a declared language or a suffix can be trusted, and what a host publishes, is not
assumed but counted over all pages, each counting by its text's probabilities. All counts
are grouped sums, combined before they are shuffled, so a host may hold any share of the
pages. The sources' log-odds are added up, as if independent given the language.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reactorlens.llm.char_ngrams import ngram_buckets
from reactorlens.llm.tables import keep
from reactorlens.operators.joins import broadcast_if_small

_ORDERS, _BITS = (3,), 16
#: Trigrams overlap and repeat topics, so a text weighs as this share of its trigrams, and no
#: text as more than this many.
_WEIGHT, _MOST = 0.2, 100
#: Pages' worth of its parent's languages that a host or domain starts with.
_PARENT_PAGES = 5.0


def visible_text(html: str) -> Column:
    """A page's text without scripts, styles, comments, tags and entities; null is empty."""
    text = F.regexp_replace(F.coalesce(html, F.lit("")), r"(?is)<(script|style)\b.*?</\1\s*>|<!--.*?-->|<[^>]*+>|&#?\w{1,8};", " ")
    return F.regexp_replace(text, r"\s+", " ")


def declared_language(html: str) -> Column:
    """The language that a page's ``html`` tag declares, wherever the tag stands outside of
    comments, scripts and styles; empty without one."""
    hidden = r"<!--.*?(?:-->|\z)|<(script|style)\b.*?(?:</\1\s*>|\z)"
    tag = r"<html\b(?:[^>]*?\blang\s*=\s*[\"']?\s*([A-Za-z]+))?[^>]*+"
    found = F.regexp_extract_all(F.coalesce(html, F.lit("")), F.lit(f"(?is){hidden}|{tag}"), F.lit(2))
    return F.lower(F.coalesce(F.get(F.array_remove(found, ""), F.lit(0)), F.lit("")))


def fit_text_model(texts: DataFrame, rows_each: int = 4_000) -> tuple[list[str], np.ndarray]:
    """All languages of ``texts`` (text, lang) and the log-likelihood of each trigram bucket in
    each, from about ``rows_each`` texts of a language, picked by a hash, or all it has. Without
    any text that has a language, both are empty."""
    chosen = texts.where("lang is not null and text is not null").select("text", "lang", F.xxhash64("text").alias("hash"))
    sizes = chosen.groupBy("lang").agg(F.approx_count_distinct("hash").alias("size"))
    # The estimated size may be some hundredths too high; a small language is still taken whole.
    share = F.lit(1.2 * rows_each) / F.col("size")
    picked = F.pmod("hash", F.lit(1 << 52)) / F.lit(float(1 << 52)) < share
    sample = chosen.join(broadcast_if_small(sizes), "lang").where(picked).dropDuplicates(["hash", "lang"])

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts: dict[str, np.ndarray] = {}
        for rows in batches:
            for text, lang in zip(rows["text"], rows["lang"]):
                found = np.bincount(ngram_buckets(text, _ORDERS, _BITS), minlength=1 << _BITS)
                counts[lang] = counts.get(lang, 0) + found
        if counts:
            yield pd.DataFrame({"lang": list(counts), "counts": [c.astype(np.int64).tobytes() for c in counts.values()]})

    fitted = sample.repartition("lang").mapInPandas(count, "lang string, counts binary").orderBy("lang").collect()
    counts = np.array([np.frombuffer(r["counts"], np.int64) for r in fitted]).reshape(-1, 1 << _BITS) + 0.5
    return [r["lang"] for r in fitted], np.log(counts / counts.sum(axis=1, keepdims=True)).T.astype(np.float32)


def _counted(pages: DataFrame, languages: int, keys: Sequence[str], into: str) -> DataFrame:
    """Sum of the text probabilities of each language over the pages of each key."""
    sums = [F.coalesce(F.sum(F.get("by_text", F.lit(i))), F.lit(0.0)) for i in range(languages)]
    return pages.groupBy(*keys).agg(F.array(*sums).alias(into))


def _normalised(weights: Column) -> Column:
    total = F.aggregate(weights, F.lit(0.0), lambda a, x: a + x)
    return F.transform(weights, lambda x: x / total)


def _smoothed(counts: str, parent: str) -> Column:
    """Language shares of a group that starts with some pages of its parent's shares."""
    return _normalised(F.zip_with(counts, parent, lambda n, p: n + p * _PARENT_PAGES))


def identify(pages: DataFrame, texts: DataFrame) -> DataFrame:
    """``page_id, host, language, probability, by_text, declared`` for every row of ``pages``
    (page_id, url, html), choosing among the languages of ``texts`` (text, lang).

    ``by_text`` is the language its text alone points to. Missing evidence (no text, no
    declared language, an address without a host) counts as a value of its own, so pages
    without any of it get what such pages mostly are. If ``texts`` names no language, all that is
    found out is null, but for ``host`` and ``declared``.
    """
    languages, likelihoods = fit_text_model(texts)
    host = F.lower(F.regexp_extract(F.coalesce("url", F.lit("")), r"^(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#:]*)", 1))
    if not languages:
        unknown = F.lit(None).cast("string")
        return pages.select(
            "page_id", host.alias("host"), unknown.alias("language"), unknown.cast("double").alias("probability"),
            unknown.alias("by_text"), F.nullif(declared_language("html"), F.lit("")).alias("declared"),
        )
    shared = pages.sparkSession.sparkContext.broadcast(likelihoods)

    @F.pandas_udf("array<double>")
    def text_probabilities(found: pd.Series) -> pd.Series:
        out = []
        for text in found:
            buckets = ngram_buckets(text.strip(), _ORDERS, _BITS) if text.strip() else np.zeros(0, np.int64)
            total = shared.value[buckets].sum(axis=0, dtype=np.float64) if len(buckets) else np.zeros(len(languages))
            total *= min(_WEIGHT, _MOST / max(len(buckets), 1))
            weights = np.exp(total - total.max())
            out.append(weights / weights.sum())
        return pd.Series(out)

    evidence = pages.select("page_id", host.alias("host"), declared_language("html").alias("declared"), text_probabilities(visible_text("html")).alias("by_text"))
    evidence = evidence.withColumns({
        "domain": F.substring_index("host", ".", -2), "suffix": F.substring_index("host", ".", -1),
    })
    evidence = keep(evidence, "page_evidence")

    overall = _counted(evidence, len(languages), [], "overall").select(_normalised(F.transform("overall", lambda n: n + 1.0)).alias("overall"))
    overall = F.array(*[F.lit(x) for x in overall.first()["overall"]])
    domains = _counted(evidence, len(languages), ["domain"], "pages").select("domain", _smoothed("pages", overall).alias("domain_share"))
    hosts = _counted(evidence, len(languages), ["host", "domain"], "host_pages").join(domains, "domain").drop("domain")

    def odds(key: str) -> DataFrame:
        """How much likelier each value of ``key`` makes each language than it is overall."""
        share = _counted(evidence, len(languages), [key], "pages").select(key, _smoothed("pages", overall).alias("share"))
        return broadcast_if_small(share.select(key, F.zip_with("share", overall, lambda s, p: F.log(s / p)).alias(f"{key}_odds")))

    joined = evidence.join(odds("declared"), "declared").join(odds("suffix"), "suffix").join(broadcast_if_small(hosts), "host")
    others = F.zip_with("host_pages", "by_text", lambda n, own: F.greatest(n - own, F.lit(0.0)))
    joined = joined.withColumn("others", others).withColumn("prior", _smoothed("others", F.col("domain_share")))
    logs = lambda c: F.transform(c, lambda p: F.log(F.greatest(p, F.lit(1e-12))))
    added = logs("by_text")
    for more in (F.col("declared_odds"), F.col("suffix_odds"), logs("prior")):
        added = F.zip_with(added, more, lambda a, b: a + b)
    joined = joined.select("page_id", "host", "declared", "by_text", added.alias("added"))
    joined = joined.withColumn("fused", _normalised(F.transform("added", lambda x: F.exp(x - F.array_max("added")))))
    names = F.array(*[F.lit(x) for x in languages])
    best = lambda c: F.get(names, (F.array_position(c, F.array_max(c)) - 1).cast("int"))
    return joined.select(
        "page_id", "host", best("fused").alias("language"), F.array_max("fused").alias("probability"),
        best("by_text").alias("by_text"), F.nullif("declared", F.lit("")).alias("declared"),
    )
