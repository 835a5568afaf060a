"""Round-trip tests for chat formatting. All turns defined here are synthetic."""

from collections import defaultdict
from hashlib import sha256
from random import Random

import pytest
from pyspark.sql import functions as F

from cardwarden.llm.chat import ChatTemplate, format_chats, compute_chat_digests
from cardwarden.operators.frames import create_literal_df
from tests.llm.corpus import (
    assert_no_python_udfs,
    generate_text,
    read_sample_rows,
    with_conflicting_columns,
)
from tests.support.comparison import assert_rows_equal, collect_rows

HEADER_TEMPLATE = ChatTemplate("<|begin|>", "<|header|>", "<|body|>\n", "<|end|>")


def turns(spark, rows):
    return create_literal_df(
        spark, rows, "conv_id long, turn long, role string, text string"
    )


def expected_digests(rows):
    conversations = defaultdict(list)
    for conv_id, turn, role, text in rows:
        conversations[conv_id].append((turn is None, turn or 0, role or "", text or ""))
    for conv_id, unsorted_turns in conversations.items():
        messages = [turn[2:] for turn in sorted(unsorted_turns)]
        transcript = "".join(f"{role}\n{text}\n" for role, text in messages)
        loss_text = "".join(text for role, text in messages if role == "assistant")
        hashes = [sha256(text.encode()).hexdigest() for text in (transcript, loss_text)]
        yield conv_id, len(messages), hashes[0], len(loss_text), hashes[1]


def test_only_conflicting_content_is_escaped(spark):
    rows = [(1, 0, "user", r"a\b <x> [ok]"), (1, 1, "assistant", r"😀</s> <\/s>")]
    [(formatted, spans)] = collect_rows(
        format_chats(turns(spark, rows)).drop("conv_id", "part")
    )
    assert formatted == (
        r"<s>[INST]user[/INST]a\b <x> [ok]</s>[INST]assistant[/INST]😀<\/s> <\\/s></s>"
    )
    assert [formatted[span["start"] : span["stop"]] for span in spans] == [
        r"😀<\/s> <\\/s>"
    ]


@pytest.mark.parametrize("template", [ChatTemplate(), HEADER_TEMPLATE])
def test_texts_and_roles_with_marker_fragments_round_trip(spark, template):
    markers = list(vars(template).values())
    rng = Random(0)
    fragments = [
        *markers,
        *(m[0] for m in markers),
        *(m[1:] for m in markers),
        "\\",
        "\\",
        "$1",
        "\n",
    ]

    def make_adversarial_text():
        return "".join(rng.choices(fragments, k=rng.randrange(7)))

    rows = [
        (
            i // 4,
            i,
            rng.choice(["user", "assistant", make_adversarial_text()]),
            make_adversarial_text(),
        )
        for i in range(1200)
    ]
    chats = format_chats(turns(spark, rows), template)
    assert_rows_equal(
        compute_chat_digests(chats, template).drop("formatted_chars"),
        expected_digests(rows),
    )


def test_handles_edge_case_turns(spark):
    rows = [
        (1, 0, None, None),
        (1, None, "assistant", "last"),
        (1, 1, "assistant", ""),
        (1, 2, "user", "tied"),
        (1, 2, "assistant", "\ufefftied\0"),
        (1, 2, "assistant", "\ufefftied\0"),
        (None, 0, "assistant", generate_text(0, 100_000) + "<" + "\\" * 50_000 + "/s>"),
        *((2, turn, "assistant", f"turn {turn}") for turn in range(3000)),
    ]
    input_df = with_conflicting_columns(
        turns(spark, rows), "part", "end", "written", "formatted"
    )
    assert_rows_equal(
        compute_chat_digests(format_chats(input_df)).drop("formatted_chars"),
        expected_digests(rows),
    )
    assert_rows_equal(compute_chat_digests(format_chats(turns(spark, []))), [])


def test_splits_long_conversation_into_parts(spark):
    rows = [(1, turn, "user", str(turn)) for turn in range(5)]
    parts = format_chats(turns(spark, rows), turns_per_part=2)
    parsed_text = F.array_join(ChatTemplate().parse(F.col("formatted"))["text"], "")
    assert_rows_equal(
        parts.select("part", parsed_text), [(0, "01"), (1, "23"), (2, "4")]
    )


def test_parser_returns_null_for_malformed_input(spark):
    turn = "[INST]user[/INST]hi</s>"
    malformed = [
        "",
        turn,
        f"x<s>{turn}",
        f"<s>{turn}x",
        f"<s>{turn}</s>",
        "<s>[INST]a</s>b[/INST]",
    ]
    texts = create_literal_df(
        spark, [(text,) for text in [*malformed, "<s>[INST]user"]], "text string"
    )
    assert texts.filter(ChatTemplate().parse(F.col("text")).isNotNull()).isEmpty()


@pytest.mark.parametrize("close", ["", "x", "<<x", "<s>x", "<\\x"])
def test_rejects_ambiguous_markers(close):
    with pytest.raises(ValueError):
        ChatTemplate(close=close)


def test_sample_conversations_round_trip(spark, data_dir):
    rows = [
        tuple(row.values())
        for row in read_sample_rows(data_dir / "sf0.01", "conversations")
    ]
    digests = compute_chat_digests(format_chats(turns(spark, rows)))
    assert_rows_equal(digests.drop("formatted_chars"), expected_digests(rows))
    assert_no_python_udfs(digests)
