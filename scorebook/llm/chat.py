"""Convert conversations into training examples, one per reply, using only Spark SQL.

Each turn is rendered as ``<turn>role<text>content</turn>`` followed by a newline. Any of these three tags
inside a role or text is escaped by inserting a backslash after its ``<``, even if backslashes are already
there. No other characters change, so escaping is fully reversible and text cannot inject a turn.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, GroupedData

from scorebook.functions.sql import to_named_columns, quote
from scorebook.operators.joins import look_up
from scorebook.operators.ordering import (
    Series,
    accumulate_in_slices,
    accumulate_in_windows,
    find_oversized_groups,
)
from scorebook.session import materialize

# Output size is quadratic in conversation length, so long conversations are split into chunks of this many turns.
TURNS_PER_TASK = 64

_OPEN = "<turn>"
_TEXT = "<text>"
_CLOSE = "</turn>\n"
_TAG_LOOKAHEAD = r"(?=\\*+(?:turn|text|/turn)>)"
# Null-safe join key: a struct wrapping a null id equals itself, whereas a bare null does not.
_CONVERSATION = "struct(conv_id) AS conversation"


def expand_replies(
    turns: DataFrame,
    *,
    target_role: str = "assistant",
    train_closing_mark: bool = False,
    keep_unanswered: bool = False,
    per_conversation: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Build one example per ``target_role`` turn from rows of ``conv_id``, ``turn``, ``role`` and ``text``.

    An example's ``text`` contains the first ``n_turns`` turns of the conversation, ending with that reply.
    The loss mask is ``text[loss_start:loss_end]`` in code points. It covers only the reply, plus the closing
    tag if ``train_closing_mark`` is set. ``is_last`` flags the longest example of each conversation.

    Turns after the last reply provide no training signal and are dropped. With ``keep_unanswered`` they are
    preserved in one extra example, which is not ``trainable`` and has an empty mask.

    Turns are ordered by ``turn`` (nulls last), then by role and text. Duplicate rows count as separate turns.
    A null role or text is treated as empty, and rows with a null ``conv_id`` form a single conversation.
    Other columns are ignored, and empty input produces no examples.

    To handle skew, turns are first counted per conversation. Long conversations are sorted and expanded across
    multiple tasks, none of which collects more text than its own longest example. The last example contains the
    whole conversation, which must therefore fit in a single value. Examples are never shuffled, so passing a step
    that groups by conversation, such as :func:`audit_examples`, as ``per_conversation`` saves a shuffle.
    """
    role = "ifnull(role, '')"
    text = "ifnull(text, '')"
    is_target = f"role = {quote(target_role)}"
    opening = f"concat({quote(_OPEN)}, {escape(role)}, {quote(_TEXT)})"
    rendered_turns = turns.selectExpr(
        "conv_id",
        "turn",
        f"{role} AS role",
        f"{opening} AS opening",
        f"{escape(text)} AS body",
    ).selectExpr("*", "length(body) AS body_chars")

    turn_length = f"length(opening) + body_chars + {len(_CLOSE)}"
    series_spec = Series(
        ["conv_id"],
        ["turn", "role", "body"],
        position="n_turns",
        totals={"chars": turn_length},
    )

    def aggregate_turns(grouped_turns: GroupedData) -> DataFrame:
        turn_struct = f"struct(n_turns, concat(opening, body, {quote(_CLOSE)}) AS text)"
        return grouped_turns.agg(
            *to_named_columns(
                transcript=f"array_join(sort_array(collect_list({turn_struct})).text, '')",
                ends=f"sort_array(collect_list(struct(n_turns, chars, body_chars, {is_target} AS trainable)))",
                last_turn=(
                    "max(n_turns)"
                    if keep_unanswered
                    else f"max(n_turns) FILTER (WHERE {is_target})"
                ),
            )
        )

    def build_examples(transcripts: DataFrame) -> DataFrame:
        turn_offsets = transcripts.selectExpr(
            "conv_id", "transcript", "last_turn", "inline(ends)"
        )
        examples = turn_offsets.filter("trainable OR n_turns = last_turn").selectExpr(
            "conv_id",
            "n_turns",
            "left(transcript, int(chars)) AS text",
            f"if(trainable, chars - {len(_CLOSE)} - body_chars, chars) AS loss_start",
            f"if(trainable, chars - {0 if train_closing_mark else len(_CLOSE)}, chars) AS loss_end",
            "trainable",
            "n_turns = last_turn AS is_last",
        )
        return per_conversation(examples) if per_conversation else examples

    oversized_groups = find_oversized_groups(
        turns.select("conv_id"), ["conv_id"], TURNS_PER_TASK
    )
    long_conv_keys = materialize(oversized_groups.selectExpr(_CONVERSATION))
    if long_conv_keys.isEmpty():
        return build_examples(
            aggregate_turns(
                accumulate_in_windows(rendered_turns, series_spec).groupBy("conv_id")
            )
        )

    keyed_turns = rendered_turns.selectExpr("*", _CONVERSATION)
    short_convs, long_convs = (
        look_up(keyed_turns, long_conv_keys, "conversation", how).drop("conversation")
        for how in ("anti", "semi")
    )
    short_transcripts = aggregate_turns(
        accumulate_in_windows(short_convs, series_spec).groupBy("conv_id")
    )
    chunk_key = to_named_columns(lot=f"(n_turns - 1) DIV {TURNS_PER_TASK}")
    chunks = materialize(
        aggregate_turns(
            accumulate_in_slices(long_convs, series_spec).groupBy("conv_id", *chunk_key)
        )
    )
    return build_examples(short_transcripts).union(
        build_examples(_prepend_earlier_chunks(chunks))
    )


def _prepend_earlier_chunks(chunks: DataFrame) -> DataFrame:
    """Prefix each chunk's ``transcript`` with all earlier chunks and attach the conversation's ``last_turn``."""
    keyed_chunks = chunks.selectExpr("*", _CONVERSATION)
    conv_bounds = keyed_chunks.groupBy("conversation").agg(
        *to_named_columns(last_lot="max(lot)", last_turn="max(last_turn)")
    )
    # Both shuffles feed steps that explode rows. An explicit partition count stops AQE from coalescing small partitions.
    num_partitions = int(chunks.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    repartitioned = look_up(
        keyed_chunks.drop("last_turn"), conv_bounds, "conversation"
    ).repartition(num_partitions, "conv_id", "lot")
    replicated = repartitioned.selectExpr(
        "*", "explode(sequence(lot, last_lot)) AS reader"
    ).selectExpr(
        "conv_id",
        "reader",
        "last_turn",
        "struct(lot, transcript) AS part",
        "if(lot = reader, ends, NULL) AS ends",
    )
    agg_cols = to_named_columns(
        transcript="array_join(sort_array(collect_list(part)).transcript, '')",
        ends="max(ends)",
    )
    return (
        replicated.repartition(num_partitions, "conv_id", "reader")
        .groupBy("conv_id", "reader", "last_turn")
        .agg(*agg_cols)
    )


def audit_examples(examples: DataFrame) -> DataFrame:
    """Compute per-conversation counts and checksums using only the examples' texts and loss masks.

    ``n_turns`` and ``turns_sha256`` (a hash of role, newline, text, newline for each turn) come from
    the last example. ``loss_chars`` and ``loss_sha256`` cover all text in the loss masks, unescaped and
    in order. ``formatted_chars`` is the total length of all ``n_examples`` examples.
    """
    serialized_turns = "array_join(transform(turns, turn -> concat(turn.role, '\\n', turn.text, '\\n')), '')"
    parsed_examples = examples.selectExpr(
        "conv_id",
        "length(text) AS chars",
        f"{unescape('substring(text, int(loss_start) + 1, int(loss_end - loss_start))')} AS masked",
        f"if(is_last, {parse_turns('text')}, NULL) AS turns",
    ).selectExpr(
        "conv_id",
        "chars",
        "masked",
        "array_size(turns) AS n_turns",
        f"sha2({serialized_turns}, 256) AS turns_sha256",
    )
    conv_stats = parsed_examples.groupBy("conv_id").agg(
        *to_named_columns(
            n_turns="bigint(max(n_turns))",
            turns_sha256="max(turns_sha256)",
            masked="array_join(sort_array(collect_list(struct(chars, masked))).masked, '')",
            formatted_chars="sum(chars)",
            n_examples="count(*)",
        )
    )
    loss_exprs = (
        "bigint(length(masked)) AS loss_chars",
        "sha2(masked, 256) AS loss_sha256",
    )
    return conv_stats.selectExpr(
        "conv_id",
        "n_turns",
        "turns_sha256",
        *loss_exprs,
        "formatted_chars",
        "n_examples",
    )


def parse_turns(formatted_text: str) -> str:
    """Parse a formatted example back into an array of ``role`` and ``text`` structs."""
    parts = f"split({formatted_text}, {quote(_CLOSE)})"
    role = f"substring(substring_index(part, {quote(_TEXT)}, 1), {len(_OPEN) + 1})"
    text = f"substring_index(part, {quote(_TEXT)}, -1)"
    return f"transform(array_remove({parts}, ''), part -> struct({unescape(role)} AS role, {unescape(text)} AS text))"


def escape(text: str) -> str:
    """Escape any chat template tags in ``text``."""
    return _regexp_replace(text, f"<{_TAG_LOOKAHEAD}", r"<\\")


def unescape(text: str) -> str:
    """Reverse :func:`escape`."""
    return _regexp_replace(text, rf"<\\{_TAG_LOOKAHEAD}", "<")


def _regexp_replace(text: str, pattern: str, replacement: str) -> str:
    return f"regexp_replace({text}, {quote(pattern)}, {quote(replacement)})"
