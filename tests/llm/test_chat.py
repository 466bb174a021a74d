"""Test that chat windows fit the token budget and round-trip exactly. All turns are synthetic."""

import hashlib
import random
import re
from itertools import groupby

import pytest
from pyspark.sql import functions as F

from playtally.llm.chat import ChatTemplate, conversation_digests, format_conversations
from tests.llm.corpus import collect_by_id, prose, table
from tests.rows import values

SCHEMA = "conv_id long, turn long, role string, text string"
ADVERSARIAL_STRINGS = [
    "</s>",
    "<s>",
    "<|text|>",
    "[INST]",
    "[/INST]",
    "\\",
    "<\\/s>",
    "<",
    "/s>",
    "\n",
    "😀",
    " a",
]


def unescaped(text):
    return re.sub(r"(?s)\\(.)", r"\1", text)


def parse_turns(text):
    assert re.fullmatch(r"(?s)(<s>.*</s>)*", text) and "[INST]" not in text
    matches = re.findall(r"(?s)<s>(.*?)<\|text\|>(.*?)</s>", text)
    return [(unescaped(role), unescaped(content)) for role, content in matches]


def tokens(turns):
    return sum(len(role) + len(text) + 3 for role, text in turns)


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_splits_conversation_into_overlapping_windows(spark):
    chat = [
        ("system", "S"),
        ("user", "q1"),
        ("assistant", "a1"),
        ("user", "q2"),
        ("assistant", "a2"),
    ]
    turns_df = table(spark, [(1, i, *turn) for i, turn in enumerate(chat)], SCHEMA)
    windows_df = format_conversations(turns_df, 20, 5, count_tokens=lambda _: F.lit(1))
    first, second = windows_df.orderBy("window").collect()
    assert parse_turns(first.text) == chat[:3]
    assert parse_turns(second.text) == [chat[0], *chat[2:]]
    assert [second.text[s.start : s.start + s.length] for s in second.loss_spans] == [
        "a2"
    ]
    assert (first.n_tokens, second.n_tokens, second.n_new_turns) == (15, 20, 2)


@pytest.mark.parametrize(("budget", "history"), [(150, 50), (60, 0)])
def test_windows_fit_budget_with_one_loss_span_per_assistant_turn(
    spark, budget, history
):
    rng = random.Random(budget)

    def generate_text():
        return "".join(
            rng.choices(ADVERSARIAL_STRINGS, k=rng.choice([0, 1, 3, 3, 8, 20, 60]))
        )

    chats = {
        conv_id: [("system", generate_text())] * (conv_id % 2)
        + [
            (rng.choice(["user", "assistant", "</s>"]), generate_text())
            for _ in range(length)
        ]
        for conv_id, length in enumerate([1, 0, 2500, *rng.choices(range(1, 30), k=40)])
    }
    rows = [
        (conv_id, i, *turn)
        for conv_id, chat in chats.items()
        for i, turn in enumerate(chat)
    ]
    rng.shuffle(rows)
    df = format_conversations(
        table(spark, rows, SCHEMA), budget, history, count_tokens=F.length
    )
    sorted_windows = df.orderBy("conv_id", "window").collect()
    n_overlap_turns = 0
    assert {window.conv_id for window in sorted_windows} == set(chats)
    for conv_id, windows in groupby(sorted_windows, lambda window: window.conv_id):
        chat, system, seen, targets = (
            chats[conv_id],
            chats[conv_id][: conv_id % 2],
            [],
            [],
        )
        for window in windows:
            turns = parse_turns(window.text)
            context = turns[: -window.n_new_turns]
            new_turns = turns[-window.n_new_turns :]
            overlap = context[len(system) :]
            assert turns[: len(system)] == system
            assert (
                overlap == seen[len(seen) - len(overlap) :]
                and tokens(overlap) <= history
            )
            assert window.n_tokens == tokens(turns)
            assert window.over_budget == (tokens(turns) > budget)
            assert window.is_whole == (len(new_turns) == len(chat))
            assert not window.over_budget or len(turns) <= len(system) + 1
            targets += [
                window.text[s.start : s.start + s.length] for s in window.loss_spans
            ]
            seen += new_turns
            n_overlap_turns += len(overlap)
        assert seen == chat
        assert list(map(unescaped, targets)) == [
            text for role, text in chat if role == "assistant"
        ]
    assert (n_overlap_turns > 0) == (history > 0)


def test_nulls_ties_duplicates_and_long_turn_round_trip(spark):
    long_text = prose(1, 50_000)
    rows = [
        *[(1, 0, "user", "b"), (1, None, "assistant", long_text), (1, 0, "user", "a")],
        *[(1, 1, "assistant", "same")] * 2,
        *[(1, 2, None, None), (None, 0, "user", ""), (None, 1, "assistant", None)],
    ]
    digests = collect_by_id(
        conversation_digests(format_conversations(table(spark, rows, SCHEMA))),
        "conv_id",
    )
    transcript = f"user\na\nuser\nb\nassistant\nsame\nassistant\nsame\n\n\nassistant\n{long_text}\n"
    assert digests[1][1:5] == (
        6,
        sha256(transcript),
        len(long_text) + 8,
        sha256("samesame" + long_text),
    )
    assert digests[None][1:5] == (2, sha256("user\n\nassistant\n\n"), 0, sha256(""))


def test_conversation_slicing_does_not_change_windows(spark):
    roles = ["system", "user", "assistant", None]
    rows = [
        (conv_id, None if i == 7 else i // 2 * 300, roles[i % 4], prose(i, i % 9))
        for conv_id, length in [(None, 40), (1, 1), (2, 3), (3, 90)]
        for i in range(length)
    ]
    turns_df = table(spark, rows + rows[:5], SCHEMA)
    sliced, mixed, unsliced = (
        values(format_conversations(turns_df, 80, 30, max_unsliced_bytes=max_bytes))
        for max_bytes in (0, 1000, 1 << 30)
    )
    assert sliced == mixed == unsliced and len(sliced) > 20


def test_loss_on_turn_end_includes_end_marker(spark):
    turns_df = table(spark, [(1, 0, "assistant", "hi")], SCHEMA)
    window = format_conversations(turns_df, loss_on_turn_end=True).first()
    assert [window.text[s.start :][: s.length] for s in window.loss_spans] == ["hi</s>"]


def test_empty_input_returns_no_rows_and_plan_has_no_python_udfs(spark, capsys):
    df = spark.range(0).selectExpr(
        "id AS conv_id", "id AS turn", "'user' AS role", "'' AS text"
    )
    digests_df = conversation_digests(format_conversations(df))
    digests_df.explain()
    assert not re.search("Python|Arrow|Pandas", capsys.readouterr().out)
    assert digests_df.collect() == []


@pytest.mark.parametrize("reserved", ["<<SYS>>", "#", "<s>x", "a\\b"])
def test_rejects_unescapable_markers(reserved):
    with pytest.raises(ValueError, match="overlap"):
        ChatTemplate(reserved=(reserved,))
