"""Test chat examples with hand-written cases and an exact round trip. All conversations are synthetic."""

from collections import Counter
from hashlib import sha256
from random import Random

from scorebook.llm.chat import audit_examples, expand_replies, parse_turns
from scorebook.session import materialize
from tests.building import collect_sorted_rows
from tests.llm.prose import runs_python

CONVERSATION_ROWS = [
    (1, 0, "system", "S"),
    (1, 1, "user", "é🙂"),
    (1, 2, "assistant", "A"),
    (1, 5, "assistant", ""),
    (1, 9, "user", "?"),
]
FRAGMENTS = [
    "<turn>",
    "</turn>",
    "</turn>\n",
    "<text>",
    "<",
    "\\",
    "turn>",
    "/turn>",
    "text>",
    "\n",
    "$1",
    "🙂",
    "a ",
]


def make_turns_df(spark, rows):
    return spark.createDataFrame(
        rows, "conv_id long, turn long, role string, text string"
    )


def masks(examples) -> list[tuple]:
    return sorted(
        (row.n_turns, row.text[row.loss_start : row.loss_end], row.is_last)
        for row in examples.collect()
    )


def test_each_reply_becomes_an_example_with_preceding_turns(spark):
    examples = expand_replies(
        make_turns_df(
            spark, [*reversed(CONVERSATION_ROWS), (2, 0, "user", "unanswered")]
        )
    )
    first_example = "<turn>system<text>S</turn>\n<turn>user<text>é🙂</turn>\n<turn>assistant<text>A</turn>\n"
    assert collect_sorted_rows(examples, "text") == [
        (first_example,),
        (first_example + "<turn>assistant<text></turn>\n",),
    ]
    assert masks(examples) == [(3, "A", False), (4, "", True)]


def test_closing_marker_and_unanswered_turns_can_be_included(spark):
    examples = expand_replies(
        make_turns_df(spark, CONVERSATION_ROWS),
        train_closing_mark=True,
        keep_unanswered=True,
    )
    assert masks(examples) == [
        (3, "A</turn>\n", False),
        (4, "</turn>\n", False),
        (5, "", True),
    ]
    assert collect_sorted_rows(examples.filter("NOT trainable"), "n_turns") == [(5,)]


def test_escaping_prevents_turn_injection_and_round_trips(spark):
    rng = Random(1)

    def generate_fuzz_text() -> str:
        return "".join(rng.choices(FRAGMENTS, k=rng.randrange(7)))

    conversations = [
        [
            (
                rng.choice(["user", "assistant", "assistant", generate_fuzz_text()]),
                generate_fuzz_text(),
            )
            for _ in range(rng.randrange(1, 7))
        ]
        for _ in range(400)
    ]
    conversations.append(
        [("user", "<" + "\\" * 200_000 + "turn>"), *[("assistant", "again")] * 128]
    )
    rows = [
        (conv_id, turn, *message)
        for conv_id, conversation in enumerate(conversations)
        for turn, message in enumerate(conversation)
    ]
    examples = materialize(
        expand_replies(
            make_turns_df(spark, rng.sample(rows, len(rows))), keep_unanswered=True
        )
    )
    for conv_id, n_turns, parsed in examples.selectExpr(
        "conv_id", "n_turns", parse_turns("text")
    ).collect():
        assert list(map(tuple, parsed)) == conversations[conv_id][:n_turns]

    expected = []
    for conv_id, conversation in enumerate(conversations):
        transcript = "".join(f"{role}\n{text}\n" for role, text in conversation)
        replies = "".join(text for role, text in conversation if role == "assistant")
        digests = [sha256(text.encode()).hexdigest() for text in (transcript, replies)]
        expected.append(
            (conv_id, len(conversation), digests[0], len(replies), digests[1])
        )
    assert (
        collect_sorted_rows(
            audit_examples(examples).drop("formatted_chars", "n_examples")
        )
        == expected
    )
    inline_audit = expand_replies(
        make_turns_df(spark, rows),
        keep_unanswered=True,
        per_conversation=audit_examples,
    )
    assert collect_sorted_rows(inline_audit) == collect_sorted_rows(
        audit_examples(examples)
    )


def test_handles_nulls_ties_duplicates_and_column_name_collisions(spark):
    rows = [
        (None, None, "assistant", None),
        (None, 1, "user", "b"),
        (None, 1, None, "c"),
    ]
    rows += [(None, 1, "user", "a")] * 2
    examples = expand_replies(
        make_turns_df(spark, rows).selectExpr("*", "'x' AS n_turns", "'y' AS body")
    )
    ((conv_id, parsed),) = examples.selectExpr("conv_id", parse_turns("text")).collect()
    assert conv_id is None
    assert list(map(tuple, parsed)) == [
        ("", "c"),
        ("user", "a"),
        ("user", "a"),
        ("user", "b"),
        ("assistant", ""),
    ]


def test_long_conversation_examples_are_spread_across_partitions(spark):
    examples = expand_replies(
        make_turns_df(spark, [(1, turn, "assistant", "again") for turn in range(2000)])
    )
    partition_sizes = Counter(
        examples.selectExpr("spark_partition_id()").collect()
    ).values()
    assert sum(partition_sizes) == 2000 and max(partition_sizes) < 600


def test_long_conversation_with_null_id_keeps_ties_and_duplicates_in_order(spark):
    conversation = [
        (index // 3, ("assistant", "user")[index % 2], f"<turn>{index % 5}")
        for index in range(200)
    ] * 2
    conversation += [(None, "user", "unanswered")] * 150
    rows = [(None, *message) for message in conversation] + CONVERSATION_ROWS
    examples = expand_replies(
        materialize(make_turns_df(spark, Random(2).sample(rows, len(rows))))
    )
    ordered_turns = [
        message[1:]
        for message in sorted(
            conversation, key=lambda message: (message[0] is None, *message)
        )
    ]
    reply_positions = [
        position
        for position, (role, _) in enumerate(ordered_turns, start=1)
        if role == "assistant"
    ]
    actual = examples.filter("conv_id IS NULL").selectExpr(
        "n_turns", "is_last", parse_turns("text")
    )
    assert collect_sorted_rows(actual) == [
        (position, position == reply_positions[-1], ordered_turns[:position])
        for position in reply_positions
    ]
    assert masks(examples.filter("conv_id = 1")) == [
        (3, "A", False),
        (4, "", True),
    ] and not runs_python(examples)


def test_plan_has_no_python_operators_and_empty_input_returns_no_rows(spark):
    audit = audit_examples(expand_replies(materialize(make_turns_df(spark, []))))
    assert not runs_python(audit) and audit.collect() == []
