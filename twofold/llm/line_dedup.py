"""Remove lines that are exact or near duplicates of an earlier line in the corpus.

Menus, licence notices and pasted passages recur with small changes, so lines are compared as word
sets. Identical sets are deduplicated first, using the 64-bit hashes of their words. The distinct
sets go through the exact similarity join in :mod:`twofold.llm.set_join`, and text is fetched only
for the candidate lines that pass its filters.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    inline,
    lit,
    monotonically_increasing_id,
    sequence,
    size,
    sort_array,
    spark_partition_id,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from twofold.functions.columns import column, columns
from twofold.llm.batches import split_batches
from twofold.llm.frames import (
    document_key,
    unique_column_name,
    clean_text,
    working_tables,
)
from twofold.llm.set_join import JaccardThreshold, filter_postings, verify_matches
from twofold.llm.word_sets import (
    SET_SCHEMA,
    SLICE_BYTES,
    summarize_word_sets,
    word_frequencies,
)
from twofold.operators.skew import salted_join
from twofold.runtime import materialize_parquet

_LINE_KEY_COLUMNS = ("document", "line_no")


def dedup_lines(
    docs: DataFrame,
    threshold: float = 0.8,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    counter_bits: int = 22,
    block_size: int = 20_000,
) -> DataFrame:
    """Remove lines whose word set has a Jaccard similarity of at least ``threshold`` to an earlier line's.

    Lines are split on line feeds; words are split on ASCII whitespace and compared in lowercase.
    Lines are ordered by document id, then line number. The earlier line may be in the same
    document, and counts as a match even if it is also removed.

    Returns every input row, with duplicate lines removed and these columns added or replaced:

    - ``removed_lines``: zero-based numbers of the removed lines;
    - ``matched_ids``: ids of the documents in which a match for a removed line was found.

    Lines with no words are preserved, as are null and empty texts. A text becomes empty if all its
    lines are removed. Null ids sort last, and rows that share an id are ordered by text hash. Rows
    with the same id and text are treated as one document and get the same result.

    Args:
        counter_bits: word frequencies are stored in ``2 ** counter_bits`` counters. More counters
            improve pruning on a large vocabulary; each adds one byte to the broadcast.
        block_size: approximate number of lines per block when searching a word's posting list.
            Neither setting changes which lines are removed.
    """
    jaccard = JaccardThreshold.at_least(threshold)
    texts = docs.select(
        document_key(id_column, text_column).alias("document"),
        clean_text(text_column).alias("text"),
    )
    with working_tables(docs.sparkSession) as persist_result:
        line_sets = materialize_parquet(
            _build_line_sets(texts, jaccard, counter_bits, block_size)
        )
        postings = filter_postings(line_sets, jaccard, block_size)
        candidates = materialize_parquet(_find_candidate_lines(line_sets, postings))
        sets = materialize_parquet(
            candidates.groupBy("summary").agg(
                F.min(struct(*_LINE_KEY_COLUMNS)).alias("first"),
                count("*").alias("n_lines"),
            )
        )
        duplicates = _find_exact_duplicate_lines(candidates, sets).unionByName(
            _find_near_duplicate_lines(texts, sets, postings, jaccard, block_size)
        )
        removals = persist_result(
            duplicates.groupBy("document").agg(
                sort_array(collect_set("line_no")).alias("lines"),
                sort_array(collect_set("matched_id")).alias("ids"),
            )
        )
    return _remove_lines(docs, removals, id_column, text_column)


def _build_line_sets(
    texts: DataFrame, jaccard: JaccardThreshold, counter_bits: int, block_size: int
) -> DataFrame:
    """Return one row per non-blank line, with its key and word set summary for the similarity join."""
    frequencies = texts.sparkSession.sparkContext.broadcast(
        word_frequencies(texts.select("text"), counter_bits)
    )

    def summarize_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, "text", SLICE_BYTES):
            row_indices, sets = summarize_word_sets(
                batch["text"], frequencies.value, jaccard, block_size
            )
            yield pa.record_batch(
                {"document": batch["document"].take(row_indices), **sets}
            )

    return texts.mapInArrow(
        summarize_batches,
        f"document {texts.schema['document'].dataType.simpleString()}, {SET_SCHEMA}",
    )


def _find_candidate_lines(line_sets: DataFrame, postings: DataFrame) -> DataFrame:
    """Return the lines whose word set occurs more than once or appears in the filtered postings."""
    set_counts = (
        line_sets.select("summary")
        .unionByName(postings.select("summary"))
        .groupBy("summary")
        .count()
    )
    candidate_sets = materialize_parquet(set_counts.filter(col("count") > 1))
    return _join_by_set(
        line_sets.select("summary", *_LINE_KEY_COLUMNS), candidate_sets, "count"
    ).drop("count")


def _join_by_set(lines: DataFrame, sets: DataFrame, count_column: str) -> DataFrame:
    return salted_join(
        lines,
        sets,
        "summary",
        count_column,
        scatter=xxhash64(*_LINE_KEY_COLUMNS, spark_partition_id()),
    )


def _find_exact_duplicate_lines(candidates: DataFrame, sets: DataFrame) -> DataFrame:
    """Return the line key and matched document id for all but the first occurrence of each word set."""
    repeated = _join_by_set(candidates, sets.filter(col("n_lines") > 1), "n_lines")
    duplicates = repeated.filter(struct(*_LINE_KEY_COLUMNS) != col("first"))
    return duplicates.select(
        *_LINE_KEY_COLUMNS, col("first.document.id").alias("matched_id")
    )


def _find_near_duplicate_lines(
    texts: DataFrame,
    sets: DataFrame,
    postings: DataFrame,
    jaccard: JaccardThreshold,
    block_size: int,
) -> DataFrame:
    """Return the first occurrence of each word set that is a near duplicate of an earlier set."""
    set_postings = postings.groupBy("summary").agg(
        collect_set(struct("word", "position")).alias("postings")
    )
    sorted_sets = materialize_parquet(
        sets.join(set_postings, "summary").select("first.*", "summary", "postings")
    ).orderBy(*_LINE_KEY_COLUMNS)
    candidates = materialize_parquet(
        sorted_sets.withColumn("line", monotonically_increasing_id())
    )

    candidates_by_doc = candidates.groupBy("document").agg(
        collect_list(struct("line_no", "line", "summary", "postings")).alias("wanted")
    )
    doc_lines = texts.join(candidates_by_doc, "document").select(
        "wanted", split("text", "\n").alias("lines")
    )
    entries_with_text = transform(
        "wanted", lambda entry: entry.withField("text", col("lines")[entry["line_no"]])
    )
    postings_with_text = (
        doc_lines.select(inline(entries_with_text))
        .distinct()
        .select("summary", "line", "text", inline("postings"))
    )

    matches = verify_matches(
        materialize_parquet(postings_with_text), jaccard, block_size
    )
    doc_id_lookup = candidates.select(
        col("line").alias("partner"), col("document.id").alias("matched_id")
    )
    return (
        matches.join(candidates, "line")
        .join(doc_id_lookup, "partner")
        .select(*_LINE_KEY_COLUMNS, "matched_id")
    )


def _remove_lines(
    docs: DataFrame, removals: DataFrame, id_column: str, text_column: str
) -> DataFrame:
    removal_column = unique_column_name(docs, "_removal")
    removal = col(removal_column)
    removal_structs = removals.select(
        struct(*columns(removals.columns)).alias(removal_column)
    )
    joined = docs.join(
        removal_structs,
        document_key(id_column, text_column) == removal["document"],
        "left",
    )

    def rebuild_text(lines: Column) -> Column:
        retained_indices = array_except(
            sequence(lit(0), size(lines) - 1), removal["lines"]
        )
        return array_join(transform(retained_indices, lambda i: lines[i]), "\n")

    # Bind the split text to a lambda variable so it is split once rather than once per line.
    deduped_text = transform(array(split(clean_text(text_column), "\n")), rebuild_text)[
        0
    ]
    output_columns = {
        text_column: when(removal.isNull(), column(text_column)).otherwise(
            deduped_text
        ),
        "removed_lines": coalesce(removal["lines"], array()),
        "matched_ids": coalesce(removal["ids"], array()),
    }
    return joined.withColumns(output_columns).drop(removal_column)
