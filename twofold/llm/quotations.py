"""Reconstruct conversations from messages that quote each other, as on mailing lists and forums.

A line's quote level is its number of leading ``>`` markers. Passages are the sentences and lines at
each level. They are normalized and hashed so that matching ignores line wrapping, case and
punctuation. Quoted passages are joined to the message where they first appeared. A reply's parent
is the message it quotes most at the shallowest quote level that has a match.

Replies form trees, but a conversation is a linear chain. The first reply to a message continues its
conversation, and each later reply starts a new one. Positions in a chain are computed by pointer
doubling. Only built-in Spark functions are used, and no thread is ever collected into a single task.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    array_max,
    array_remove,
    array_union,
    btrim,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    flatten,
    floor,
    format_string,
    inline,
    length,
    lit,
    lower,
    md5,
    regexp_count,
    regexp_extract,
    regexp_replace,
    replace,
    sort_array,
    split,
    struct,
    to_json,
    transform,
    unhex,
    when,
    xxhash64,
)

from twofold.functions.columns import column, columns
from twofold.llm.frames import clean_text, working_tables
from twofold.operators.skew import salted_join
from twofold.runtime import materialize_parquet, union_all

# Format string for one transcript turn: role, then text.
TURN_TEMPLATE = "<|%s|>\n%s\n"
UNKNOWN_ROLE = "unknown"

_QUOTE_MARKS = r"^[ \t>]*"
_IGNORED_IN_PASSAGES = r"[^a-z.\n\p{L}\p{N}]+"

# A line such as "On Monday, Sam wrote:" directly above a quote, in English, German, French or Spanish.
_ATTRIBUTION = (
    r"(?md)^.*+(?<=(?:wrote|writes|schrieb|a écrit|escribió) ?:[ \t]{0,8})\n(?=\s*>)"
)


def link_quotations(
    messages: DataFrame,
    order_columns: Sequence[str],
    scope_columns: Sequence[str] = (),
    *,
    role_column: str = "role",
    text_column: str = "text",
) -> DataFrame:
    """Return one row per message, with quotes removed and its position in a conversation.

    ``order_columns`` define the message order, such as a timestamp and an id. Quotes are matched
    against earlier messages with the same ``scope_columns`` values, such as the mailing list. A
    message is identified by a struct of the scope and order columns. The output columns are:

    - ``message``, ``role``, and ``text`` without quoted lines and their attribution lines;
    - ``quote_depth``: the maximum quote level;
    - ``reply_to``: the parent's ``message``, ``role`` and ``text``, or null;
    - ``conversation``: a digest identifying the reply chain, and ``position``: the zero-based index in it.

    A passage that appears unquoted in several messages is down-weighted and attributed to the
    earliest. Ties between candidate parents go to the latest. A message with no matching quotes
    starts a new conversation. Null is a valid scope value and sorts first; messages with equal sort
    keys cannot reply to each other. Null text is treated as empty. Duplicate rows are dropped, and
    other columns are ignored.
    """
    projected = messages.select(
        struct(*columns([*scope_columns, *order_columns])).alias("message"),
        xxhash64(to_json(struct(lit(0), *columns(scope_columns)))).alias("scope"),
        column(role_column).cast("string").alias("role"),
        clean_text(text_column).alias("text"),
    )
    with working_tables(messages.sparkSession) as persist_result:
        parsed = materialize_parquet(_parse_messages(projected).dropDuplicates(["key"]))
        replies = materialize_parquet(_find_reply_links(parsed))
        reply_stats = replies.groupBy("parent").agg(
            F.min(struct("message", "key"))["key"].alias("first_reply"),
            count("*").alias("n_replies"),
        )
        parent_lookup = parsed.select(
            col("key").alias("parent"),
            struct("message", "role", "text").alias("reply_to"),
        )
        parents = materialize_parquet(reply_stats.join(parent_lookup, "parent"))
        reply_contexts = salted_join(replies, parents, "parent", "n_replies").select(
            "key", "reply_to"
        )
        chain_positions = _resolve_reply_chains(
            parents.select(col("first_reply").alias("key"), "parent")
        )
        return persist_result(
            parsed.join(reply_contexts, "key", "left")
            .join(chain_positions, "key", "left")
            .select(
                "message",
                "role",
                "text",
                "quote_depth",
                "reply_to",
                lower(F.hex(coalesce("ancestor", "key"))).alias("conversation"),
                coalesce("distance", lit(0)).alias("position"),
            )
        )


def format_conversations(
    linked: DataFrame, template: str = TURN_TEMPLATE, turns_per_part: int = 256
) -> DataFrame:
    """Aggregate the output of :func:`link_quotations` into ``conversation, part, turns, transcript``.

    ``turns`` lists ``message``, ``role`` and ``text`` in reply order. A conversation that branches
    off another starts with its parent message. Long conversations are split across rows, indexed by
    a zero-based ``part``, to bound the row size without dropping turns.
    """
    current_turn = struct("position", struct("message", "role", "text").alias("turn"))
    parent_turn = struct(
        (col("position") - 1).alias("position"), col("reply_to").alias("turn")
    )
    is_branch_start = (col("position") == 0) & col("reply_to").isNotNull()
    entries = linked.select(
        "conversation",
        floor(col("position") / turns_per_part).alias("part"),
        explode(
            when(is_branch_start, array(parent_turn, current_turn)).otherwise(
                array(current_turn)
            )
        ).alias("entry"),
    )
    grouped = entries.groupBy("conversation", "part").agg(
        sort_array(collect_list("entry"))["turn"].alias("turns")
    )

    def format_turn(turn: Column) -> Column:
        return format_string(
            template, coalesce(turn["role"], lit(UNKNOWN_ROLE)), turn["text"]
        )

    return grouped.withColumn(
        "transcript", array_join(transform("turns", format_turn), "")
    )


def _parse_messages(messages: DataFrame) -> DataFrame:
    """Compute each message's ``key``, unquoted ``text``, and hashed ``passages`` per quote level."""

    def tag_quote_level(line: Column) -> Column:
        quote_prefix = regexp_extract(line, _QUOTE_MARKS, 0)
        return struct(
            regexp_count(quote_prefix, lit(">")).alias("level"), line.alias("line")
        )

    def get_lines_at_level(level: Column) -> Column:
        return F.filter("lines", lambda entry: entry["level"] == level)["line"]

    def normalize_level(level: Column) -> Column:
        """Reduce a quote level's text to lowercase letters, digits, newlines and sentence-ending periods."""
        joined = _apply_replacements(
            array_join(get_lines_at_level(level), "\n"), {" ": "", "!": ".", "?": "."}
        )
        return struct(
            level.alias("level"),
            regexp_replace(lower(joined), _IGNORED_IN_PASSAGES, "").alias("body"),
        )

    def extract_passages(section: Column) -> Column:
        def hash_passage(passage: Column) -> Column:
            digest = xxhash64("scope", passage).alias("passage")
            return struct(
                section["level"].alias("level"), digest, length(passage).alias("length")
            )

        sentences = split(
            _apply_replacements(section["body"], {"\n\n": ".", "\n": ""}), r"\."
        )
        lines = split(_apply_replacements(section["body"], {".": ""}), "\n")
        return transform(array_remove(array_union(sentences, lines), ""), hash_passage)

    text = regexp_replace(
        _apply_replacements(col("text"), {"\r\n": "\n"}), _ATTRIBUTION, ""
    )
    with_lines = messages.withColumn(
        "lines", transform(split(text, "\n"), tag_quote_level)
    )
    return with_lines.select(
        unhex(
            md5(to_json(struct("message", "role", xxhash64("message", "text"))))
        ).alias("key"),
        "message",
        "role",
        btrim(array_join(get_lines_at_level(lit(0)), "\n"), lit("\n")).alias("text"),
        array_max("lines.level").alias("quote_depth"),
        flatten(
            transform(
                transform(array_distinct("lines.level"), normalize_level),
                extract_passages,
            )
        ).alias("passages"),
    )


def _apply_replacements(text: Column, replacements: Mapping[str, str]) -> Column:
    for old, new in replacements.items():
        text = replace(text, lit(old), lit(new))
    return text


def _find_reply_links(parsed: DataFrame) -> DataFrame:
    """Return the ``key`` and ``message`` of each reply, with the key of its ``parent``."""
    passages = parsed.select("key", "message", inline("passages"))
    is_unquoted = col("level") == 0
    earliest_message = F.min(struct("message", "key")).alias("origin")
    passage_sources = (
        passages.filter(is_unquoted)
        .groupBy("passage")
        .agg(earliest_message, count("*").alias("n_writers"))
    )
    quote_counts = (
        passages.filter(~is_unquoted)
        .groupBy("passage")
        .agg(count("*").alias("n_quotes"))
    )
    origins = materialize_parquet(passage_sources.join(quote_counts, "passage"))
    quotes = salted_join(passages.filter(~is_unquoted), origins, "passage", "n_quotes")
    candidate_scores = (
        quotes.filter(col("origin.message") < col("message"))
        .groupBy("key", "message", "level", "origin")
        .agg(F.sum(ceil(col("length") / col("n_writers"))).alias("support"))
    )
    best_candidate = F.max(struct(-col("level"), "support", "origin"))
    return candidate_scores.groupBy("key", "message").agg(
        best_candidate["origin"]["key"].alias("parent")
    )


def _resolve_reply_chains(links: DataFrame) -> DataFrame:
    """Return the root ``ancestor`` and the ``distance`` to it for each ``key`` that has a ``parent``.

    Each iteration doubles the distance a pointer covers. Within a chain, no two unresolved pointers
    target the same message, so the join has no hot keys.
    """
    pending = links.select(
        "key", col("parent").alias("ancestor"), lit(1).cast("bigint").alias("distance")
    )
    pending = pending.withColumn("done", lit(False))
    resolved = []
    while True:
        next_hops = union_all([pending, *resolved]).toDF(
            "ancestor", "next_ancestor", "next_distance", "next_done"
        )
        updated = materialize_parquet(
            pending.join(next_hops, "ancestor", "left").select(
                "key",
                coalesce("next_ancestor", "ancestor").alias("ancestor"),
                (col("distance") + coalesce("next_distance", lit(0))).alias("distance"),
                coalesce("next_done", lit(True)).alias("done"),
            )
        )
        resolved.append(updated.filter("done"))
        pending = updated.filter("NOT done")
        if pending.isEmpty():
            return union_all(resolved).drop("done")
