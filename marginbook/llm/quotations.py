"""Thread messages that quote one another into chats in reply order, using only Spark built-in functions.

A quote is a line that starts with one ``>`` per nesting level. The lines and sentences of a message, both original and
quoted, are normalised and hashed as *passages*, so that a quote still matches after being shortened or rewrapped.
Quoted passages are joined to their source messages to identify the parent of each reply.

The data can be heavily skewed: one conversation may hold a third of all messages. No conversation is therefore sorted
or collected in a single task.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_remove,
    array_union,
    asc_nulls_last,
    btrim,
    collect_list,
    concat,
    desc,
    expr,
    inline,
    length,
    lit,
    lower,
    octet_length,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from marginbook.llm.documents import sanitize_text
from marginbook.llm.reply_order import depth_first_order
from marginbook.llm.tables import stored
from marginbook.operators.joins import null_safe_join
from marginbook.operators.ordered import with_preceding_max, with_running_sums

_CODE_FENCE = r"(?md)^(?=```)"
_QUOTE_MARKER = r"(?md)(?:^|\G)[ \t]*+>[ \t]*+"
# The attribution line that email clients insert before a quote, in English, German, French and Spanish.
_ATTRIBUTION = r"(?md)^(>*+)(?=.{0,300}:[ \t]*+\n).*\b(?:wrote|writes|schrieb|a écrit|escribió).*\n(?=(?:\1\n)?\1>)"
_QUOTED_LINES = r"(?md)(?:^>.*+\n?)++\n?"
# Consecutive lines at the same quote level, up to a blank line.
_PARAGRAPH = r"(?md)^(>*+).++(?:\n\1(?!>).++)*+"
_SENTENCE_END = r"(?<=[.!?])\s+"


def _normalize_quote_markers(text: Column) -> Column:
    """Normalise each quote prefix in ``text`` to one ``>`` per level and remove attribution lines."""
    return regexp_replace(regexp_replace(text, _QUOTE_MARKER, ">"), _ATTRIBUTION, "")


def _hash_passages(paragraph: Column) -> Column:
    """Return a paragraph's quote ``level`` and the ``passage`` hash and ``weight`` of each line and sentence."""
    passages = array_union(split(paragraph, "\n"), split(paragraph, _SENTENCE_END))
    normalized = transform(
        passages, lambda passage: lower(regexp_replace(passage, r"[^\p{L}\p{N}]+", ""))
    )
    hashed = transform(
        array_remove(array_distinct(normalized), ""),
        lambda passage: struct(
            xxhash64(passage).alias("passage"), octet_length(passage).alias("weight")
        ),
    )
    return struct(
        length(regexp_extract(paragraph, "^>*", 0)).alias("level"),
        hashed.alias("passages"),
    )


def parse_quotes(messages: DataFrame) -> DataFrame:
    """Return each message with a row ``digest``, its ``text`` with quotes removed, and its hashed ``paragraphs``."""
    # Splitting at fences gives alternating prose and code parts. Code lines are never quotes, even if they start with ">".
    parts = split(
        concat(lit("\n"), replace(sanitize_text(), lit("\r\n"), lit("\n"))), _CODE_FENCE
    )
    with_parts = messages.select(
        "conv_id",
        "turn",
        "role",
        xxhash64("turn", "role", sanitize_text()).alias("digest"),
        transform(
            parts,
            lambda part, i: when(i % 2 == 0, _normalize_quote_markers(part)).otherwise(
                part
            ),
        ).alias("parts"),
    )
    unquoted_parts = transform(
        "parts",
        lambda part, i: when(
            i % 2 == 0, regexp_replace(part, _QUOTED_LINES, "")
        ).otherwise(part),
    )
    normalized_parts = transform(
        "parts",
        lambda part, i: when(i % 2 == 0, part).otherwise(
            regexp_replace(part, _QUOTE_MARKER, "")
        ),
    )
    paragraphs = regexp_extract_all(
        array_join(normalized_parts, ""), lit(_PARAGRAPH), 0
    )
    return with_parts.withColumns(
        {
            "text": btrim(array_join(unquoted_parts, ""), lit(" \t\n")),
            "paragraphs": transform(paragraphs, _hash_passages),
        }
    ).drop("parts")


def _quoted_parents(numbered_messages: DataFrame) -> DataFrame:
    """Find the ``parent`` and ``quote_level`` of each message (``conv_id``, ``number``) that quotes an earlier one.

    The outermost quote level with a match is used. Within it, candidate parents are ranked by the total length of
    passages with only one earlier source, then by the total length of all matched passages. A passage with several
    sources is attributed to the nearest preceding one.
    """
    passages = numbered_messages.select("conv_id", "number", inline("paragraphs"))
    passages = passages.select("conv_id", "number", "level", inline("passages"))
    source_exprs = {
        "parent": "IF(level = 0, number, NULL)",
        "minus_first": "IF(level = 0, -number, NULL)",
    }
    # Sort a message's quotes before its original passages so that it never matches itself as their source.
    with_sources = with_preceding_max(
        passages, ["conv_id", "passage"], ["number", desc("level")], source_exprs
    )
    return (
        with_sources.filter("level > 0 AND parent IS NOT NULL")
        .groupBy("conv_id", "number", "level", "parent")
        .agg(
            expr("sum(IF(parent = -minus_first, weight, 0)) AS certain"),
            F.sum("weight").alias("weight"),
        )
        .groupBy("conv_id", "number")
        .agg(expr("max(struct(-level, certain, weight, parent, level)) AS best"))
        .selectExpr("conv_id", "number", "best.parent", "best.level AS quote_level")
    )


def thread_messages(messages: DataFrame) -> DataFrame:
    """Strip quotes from ``messages`` (``conv_id``, ``turn``, ``role``, ``text``) and thread them in reply order.

    ``reply_to`` is the parent turn: the one quoted at ``quote_level``, or otherwise the previous one, in which case
    the level is null. ``position`` is the zero-based depth-first index within the conversation: each message is
    followed by all of its replies, oldest first. ``depth`` is its depth in the reply tree. Quotes and their
    attributions are removed even if their source is not found, but fenced code is preserved.

    Null text is treated as empty, and a message containing only quotes is kept with empty text. Duplicate rows are
    dropped. Null turns sort last, and ties are broken by role and a hash of the text. Rows with a null ``conv_id``
    form one conversation. Other columns are ignored, and empty input produces empty output.
    """
    key_cols = ["conv_id", "digest"]
    parsed = stored(parse_quotes(messages))
    deduplicated = parsed.select(*key_cols, "turn", "role").distinct()
    numbered = stored(
        with_running_sums(
            deduplicated,
            ["conv_id"],
            [asc_nulls_last("turn"), "role", "digest"],
            {"number": "1"},
        )
    )

    quoted_parents = _quoted_parents(
        null_safe_join(
            parsed.select(*key_cols, "paragraphs").dropDuplicates(key_cols),
            numbered,
            key_cols,
        )
    )
    reply_tree = null_safe_join(numbered, quoted_parents, ["conv_id", "number"], "left")
    reply_tree = stored(
        reply_tree.withColumn("parent", expr("ifnull(parent, number - 1)"))
    )

    parent_turns = numbered.selectExpr(
        "conv_id", "number AS parent", "turn AS reply_to"
    )
    ordered = null_safe_join(
        reply_tree, depth_first_order(reply_tree), ["conv_id", "number"]
    )
    ordered = null_safe_join(ordered, parent_turns, ["conv_id", "parent"], "left")
    texts = parsed.select(struct(*key_cols).alias("message"), "text").dropDuplicates(
        ["message"]
    )
    return (
        ordered.withColumn("message", struct(*key_cols))
        .join(texts, "message")
        .select(
            "conv_id",
            "position",
            "turn",
            "role",
            "reply_to",
            "quote_level",
            "depth",
            "text",
        )
    )


def format_chats(threaded: DataFrame, max_messages: int = 32) -> DataFrame:
    """Group the output of ``thread_messages`` into chats: ``conv_id``, ``part``, ordered ``messages`` and ``text``.

    Conversations longer than ``max_messages`` are split into parts, which bounds row size without dropping messages.
    In the text, each message is prefixed with its role, such as ``<|user|>``; a null role is rendered as ``unknown``.
    """
    message = struct(
        "position",
        *(name for name in threaded.columns if name not in ("conv_id", "position")),
    )
    grouped = threaded.groupBy("conv_id", expr(f"position DIV {max_messages} AS part"))
    render_expr = r"transform(messages, message -> concat('<|', ifnull(message.role, 'unknown'), '|>\n', message.text))"
    chats = grouped.agg(sort_array(collect_list(message)).alias("messages"))
    return chats.withColumn("text", array_join(expr(render_expr), "\n"))
