"""Identify the language of web pages from their text, HTML language declaration and URL.

By Bayes' rule, assuming the three signals are conditionally independent given the language,

    P(language | page)  ~  P(text | language) * P(declared | language) * P(language | host).

The text is scored with a byte trigram model trained on labelled documents. The other two factors
are estimated from the input pages by aggregating their text-based votes. Priors are smoothed
hierarchically (host, domain, URL suffix, whole crawl), so a host with few pages backs off to its
parent levels. A declared language is weighted by how well it agrees with the text-based votes.
All aggregates are leave-one-out, to avoid counting a page's own text twice.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    count,
    desc,
    lit,
    lower,
    nullif,
    regexp_extract,
    rtrim,
    struct,
    substring_index,
    when,
)

from twofold.functions.columns import column
from twofold.llm.batches import make_batch_udf, list_array, split_batches, struct_array
from twofold.llm.frames import clean_text, working_tables
from twofold.llm.texts import joined_bytes
from twofold.operators.skew import salted_join
from twofold.runtime import fits_broadcast, materialize_parquet

# Majority language for each country-code top-level domain.
SUFFIX_LANGUAGES = {
    "ar": "es",
    "at": "de",
    "au": "en",
    "br": "pt",
    "cl": "es",
    "cn": "zh",
    "cz": "cs",
    "de": "de",
    "dk": "da",
    "es": "es",
    "fi": "fi",
    "fr": "fr",
    "gr": "el",
    "hu": "hu",
    "ie": "en",
    "it": "it",
    "jp": "ja",
    "kr": "ko",
    "mx": "es",
    "nl": "nl",
    "no": "no",
    "nz": "en",
    "pl": "pl",
    "pt": "pt",
    "ro": "ro",
    "ru": "ru",
    "se": "sv",
    "tr": "tr",
    "tw": "zh",
    "ua": "uk",
    "uk": "en",
    "us": "en",
    "vn": "vi",
}

_BUCKET_BITS = 16
_TRIGRAM_SMOOTHING = 0.01

# Votes per page. Integer votes make sums order-independent and subtraction exact.
_VOTE_SCALE = 1 << 20

_HIERARCHY = ("suffix", "domain", "host")
_LEVELS = (*_HIERARCHY, "declared")

# Boilerplate elements to strip. An unclosed comment, script or style extends to the end of the page.
_BOILERPLATE = (
    r"(?is)<!--.*?(-->|$)|<script\b.*?(</script\s*>|$)|<style\b.*?(</style\s*>|$)"
    r"|<nav\b.*?</nav\s*>|<footer\b.*?</footer\s*>"
)
_TAG_OR_ENTITY = r"<[a-zA-Z/!?][^<>]*>|&#?[a-zA-Z0-9]+;"
_DECLARATIONS = (
    r"""(?i)<html(?=\s)[^<>]*?[\s:]lang\s*=\s*["']?\s*([a-z]{2,3})(?![a-z])""",
    r"""(?i)<meta\s(?=[^<>]*content-language)[^<>]*?content\s*=\s*["']?\s*([a-z]{2,3})(?![a-z])""",
)
_HOST = r"^\s*(?:[a-z][a-z0-9+.-]*:(?=//))?/*(?:[^/?#@]*@)?([^/?#:\s]{1,253})"


@dataclass(frozen=True)
class FusionSettings:
    """Initial weight of each signal, before it is updated with crawl statistics.

    Attributes:
        text_weight: exponent applied to the text likelihood to correct for overlapping trigrams.
        smoothing_pages: pseudo-count, in pages, for smoothing a level towards its parent.
        declared_trust: share of the prior probability initially assigned to the declared language.
        suffix_trust: the equivalent share for the suffix's language in ``suffix_languages``.
    """

    text_weight: float = 1 / 3
    smoothing_pages: float = 10.0
    declared_trust: float = 0.8
    suffix_trust: float = 0.6
    suffix_languages: Mapping[str, str] = field(default_factory=SUFFIX_LANGUAGES.copy)


@dataclass(frozen=True)
class TrigramModel:
    """Per-language log probabilities of byte trigrams, hashed into 65,536 buckets."""

    languages: tuple[str, ...]
    log_probabilities: np.ndarray

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        text_column: str = "text",
        language_column: str = "lang",
        max_languages: int = 256,
    ) -> TrigramModel:
        """Fit the model on full-text trigram counts for the ``max_languages`` most frequent labels.

        Rows with a null or empty label are ignored. Each language adds 256 kB to the model.
        """
        texts = docs.select(
            clean_text(language_column).alias("language"),
            clean_text(text_column).alias("text"),
        )
        doc_counts = texts.filter(col("language") != "").groupBy("language").count()
        languages = sorted(
            row.language
            for row in doc_counts.orderBy(desc("count"), "language").take(max_languages)
        )
        partial_counts = texts.mapInArrow(
            partial(_count_trigrams, languages=languages), "cell bigint, n bigint"
        )
        totals = partial_counts.groupBy("cell").agg(F.sum("n").alias("n")).toArrow()

        counts = np.zeros((len(languages), 1 << _BUCKET_BITS), np.float32)
        counts.flat[totals["cell"].to_numpy()] = totals["n"].to_numpy()
        probs = counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)
        return cls(
            tuple(languages),
            np.log(
                (1 - _TRIGRAM_SMOOTHING) * probs + _TRIGRAM_SMOOTHING / counts.shape[1]
            ),
        )


def identify_languages(
    pages: DataFrame,
    model: TrigramModel,
    fusion: FusionSettings = FusionSettings(),
    *,
    id_column: str = "page_id",
    url_column: str = "url",
    html_column: str = "html",
) -> DataFrame:
    """Return each row's id, its most likely ``language`` and that language's probability as ``confidence``.

    The output also includes the signals used: ``text_language`` (the text-only prediction), the
    ``declared`` language, ``host`` and ``suffix``, each null if missing. Input may be HTML or plain text.

    Null, empty or unparseable signals are ignored, so a page with none gets the crawl's most common
    language. Ties are broken by the label's code point order. Duplicate rows each vote and are each
    returned. A model with no languages yields null predictions. Other columns are not read.
    """
    spark = pages.sparkSession
    languages = model.languages
    broadcast_log_probs = spark.sparkContext.broadcast(model.log_probabilities)
    score_udf = make_batch_udf(
        lambda html: _score_page_text(
            html, broadcast_log_probs.value, fusion.text_weight
        ),
        "struct<log_likelihoods array<double>, votes array<bigint>>",
    )
    html = clean_text(html_column)
    declared = coalesce(
        *(
            nullif(regexp_extract(html, pattern, 1), lit(""))
            for pattern in _DECLARATIONS
        )
    )
    host = rtrim(regexp_extract(lower(clean_text(url_column)), _HOST, 1), lit("."))
    evidence = pages.select(
        column(id_column).alias("id"),
        host.alias("host"),
        coalesce(lower(declared), lit("")).alias("declared"),
        score_udf(html).alias("text"),
    )
    vote_sums = array(
        *(coalesce(F.sum(col("text.votes")[i]), lit(0)) for i in range(len(languages)))
    )
    vote_sums = vote_sums.cast("array<bigint>")

    with working_tables(spark) as persist_result:
        evidence = enriched = materialize_parquet(_with_domain_and_suffix(evidence))
        for level in _LEVELS:
            totals = materialize_parquet(
                evidence.groupBy(level).agg(
                    vote_sums.alias(f"{level}_votes"), count("*").alias("n_pages")
                )
            )
            if fits_broadcast(totals):
                enriched = enriched.join(broadcast(totals), level).drop("n_pages")
            else:
                enriched = salted_join(enriched, totals, level, "n_pages").drop(
                    "n_pages"
                )

        crawl_votes = np.array(evidence.agg(vote_sums).first()[0], np.int64)
        fuse_udf = make_batch_udf(
            partial(
                _fuse_evidence,
                crawl_votes=crawl_votes,
                languages=languages,
                fusion=fusion,
            ),
            "struct<language string, confidence double, text_language string>",
        )
        votes = struct(
            "text.votes", *(col(f"{level}_votes").alias(level) for level in _LEVELS)
        )
        fused = enriched.withColumn(
            "verdict",
            fuse_udf(col("text.log_likelihoods"), votes, "declared", "suffix"),
        )
        evidence_columns = (
            nullif(name, lit("")).alias(name) for name in ("declared", "host", "suffix")
        )
        return persist_result(
            fused.select("id", "verdict.*", *evidence_columns)
        ).withColumnRenamed("id", id_column)


def _with_domain_and_suffix(evidence: DataFrame) -> DataFrame:
    """Add ``domain`` (the host's last two labels, or three as in ``example.co.uk``) and ``suffix``.

    A numeric host, such as an IPv4 address, is its own domain and has an empty suffix.
    """
    host = col("host")
    is_numeric = host.rlike(r"^[0-9.]*$")
    has_second_level = host.rlike(r"\.(ac|co|com|edu|gov|net|org)\.[a-z]{2}$")
    domain = when(is_numeric, host).when(
        has_second_level, substring_index(host, ".", -3)
    )
    suffix = when(is_numeric, "").otherwise(substring_index(host, ".", -1))
    return evidence.withColumns(
        {"domain": domain.otherwise(substring_index(host, ".", -2)), "suffix": suffix}
    )


def _extract_trigrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the row index and hash bucket of every byte trigram centred on a letter byte.

    Text is lowercased. Non-letter ASCII characters and text boundaries are treated as spaces.
    """
    padded = pc.binary_join_element_wise(
        pc.utf8_lower(texts).cast(pa.string()), "", " "
    )
    data = np.append(np.uint8(ord(" ")), np.frombuffer(joined_bytes(padded), np.uint8))
    is_letter = (data >= 128) | ((data >= ord("a")) & (data <= ord("z")))
    data = np.where(is_letter, data, ord(" ")).astype(np.uint32)
    trigrams = (data[:-2] << 16 | data[1:-1] << 8 | data[2:])[is_letter[1:-1]]
    row_indices = np.repeat(
        np.arange(len(texts), dtype=np.int32), pc.binary_length(padded).to_numpy()
    )
    # Fibonacci hashing: the multiplier is 2 ** 32 divided by the golden ratio.
    return row_indices[is_letter[1:]], trigrams * np.uint32(2654435769) >> (
        32 - _BUCKET_BITS
    )


def _count_trigrams(
    batches: Iterator[pa.RecordBatch], languages: list[str]
) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(len(languages) << _BUCKET_BITS, np.int64)
    for batch in split_batches(batches, "text"):
        language_indices = pc.index_in(
            batch["language"], pa.array(languages, batch["language"].type)
        )
        row_indices, buckets = _extract_trigrams(
            batch["text"].filter(language_indices.is_valid())
        )
        np.add.at(
            counts,
            (language_indices.drop_null().to_numpy() << _BUCKET_BITS)[row_indices]
            | buckets,
            1,
        )
    cells = np.flatnonzero(counts)
    yield pa.record_batch({"cell": cells, "n": counts[cells]})


def _score_page_text(
    html: pa.Array, log_probabilities: np.ndarray, text_weight: float
) -> pa.StructArray:
    """Strip markup and return each page's weighted log likelihood and proportional votes per language."""
    texts = pc.replace_substring_regex(
        pc.replace_substring_regex(html, _BOILERPLATE, " "), _TAG_OR_ENTITY, " "
    )
    row_indices, buckets = _extract_trigrams(texts)
    log_likelihoods = np.zeros((len(html), len(log_probabilities)))
    for language_index, bucket_log_probs in enumerate(log_probabilities):
        log_likelihoods[:, language_index] = text_weight * np.bincount(
            row_indices, bucket_log_probs[buckets], len(html)
        )
    has_text = np.bincount(row_indices, minlength=len(html)) > 0
    votes = np.rint(_softmax(log_likelihoods) * has_text[:, None] * _VOTE_SCALE).astype(
        np.int64
    )
    lengths = np.full(len(html), len(log_probabilities))
    return struct_array(
        {
            "log_likelihoods": list_array(log_likelihoods.ravel(), lengths),
            "votes": list_array(votes.ravel(), lengths),
        }
    )


def _fuse_evidence(
    log_likelihoods: pa.ListArray,
    votes: pa.StructArray,
    declared: pa.Array,
    suffixes: pa.Array,
    crawl_votes: np.ndarray,
    languages: tuple[str, ...],
    fusion: FusionSettings,
) -> pa.StructArray:
    n_pages = len(votes)
    labels = pa.array(languages, pa.string())
    if not languages:
        nulls = pa.nulls(n_pages, pa.string())
        return struct_array(
            {
                "language": nulls,
                "confidence": nulls.cast(pa.float64()),
                "text_language": nulls,
            }
        )

    def to_matrix(lists: pa.ListArray) -> np.ndarray:
        return lists.flatten().to_numpy().reshape(n_pages, -1)

    def update_prior(base_prior: np.ndarray, level_votes: np.ndarray) -> np.ndarray:
        smoothed_counts = (
            level_votes - page_votes
        ) / _VOTE_SCALE + fusion.smoothing_pages * base_prior
        return smoothed_counts / smoothed_counts.sum(axis=1, keepdims=True)

    def apply_hints(
        base_prior: np.ndarray, hints: list[str | None], hint_weight: float
    ) -> np.ndarray:
        hint_mask = np.array(hints, object)[:, None] == np.array(
            [language.lower() for language in languages], object
        )
        return base_prior + hint_weight * (
            hint_mask - base_prior * hint_mask.sum(axis=1, keepdims=True)
        )

    page_votes = to_matrix(votes.field("votes"))
    crawl_prior = update_prior(np.full(len(languages), 1 / len(languages)), crawl_votes)
    prior = apply_hints(
        crawl_prior,
        list(map(fusion.suffix_languages.get, suffixes.to_pylist())),
        fusion.suffix_trust,
    )
    for level in _HIERARCHY:
        prior = update_prior(prior, to_matrix(votes.field(level)))

    # P(declared | language) is proportional to P(language | declared) / P(language).
    declared_prior = apply_hints(
        crawl_prior, declared.to_pylist(), fusion.declared_trust
    )
    declared_likelihood = (
        update_prior(declared_prior, to_matrix(votes.field("declared"))) / crawl_prior
    )
    declared_likelihood[pc.equal(declared, "").to_numpy(zero_copy_only=False)] = 1
    posterior = _softmax(
        to_matrix(log_likelihoods) + np.log(prior) + np.log(declared_likelihood)
    )
    return struct_array(
        {
            "language": labels.take(posterior.argmax(axis=1)),
            "confidence": posterior.max(axis=1),
            "text_language": labels.take(
                pa.array(page_votes.argmax(axis=1), mask=~page_votes.any(axis=1))
            ),
        }
    )


def _softmax(log_weights: np.ndarray) -> np.ndarray:
    weights = np.exp(
        log_weights - log_weights.max(axis=1, keepdims=True, initial=-np.inf)
    )
    return weights / weights.sum(axis=1, keepdims=True)
