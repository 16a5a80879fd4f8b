"""All chat turns here are made up for the tests."""

import itertools
import random

import pytest
from pyspark.sql import functions as F

from daybook.frames import create_local_df
from daybook.llm import reply_trees
from daybook.llm.chat_template import ChatTemplate
from daybook.llm.queries import SCHEMAS
from daybook.llm.reply_trees import format_best_branches, format_logs
from tests.llm.support import add_conflicting_columns
from tests.support import sort_rows, collect_rows

SCHEMA = "conv_id long, message_id long, parent_id long, role string, text string, score double"
TEMPLATE = ChatTemplate()


def collect_turn_texts(chats_df):
    turn_texts = TEMPLATE.parse(F.col("formatted"))["text"].alias("texts")
    return collect_rows(chats_df.select("conv_id", "branch", turn_texts))


def test_best_branches_match_brute_force(spark, either_join, monkeypatch):
    monkeypatch.setattr(reply_trees, "LARGE_TREE", 50)
    rng, messages, expected = random.Random(1), [], []
    for conv_id, (size, max_lookback) in enumerate(
        [(1, 1), (37, 1), (60, 3), (90, 90), (8, 2)]
    ):
        parents = [
            None,
            *(rng.randrange(max(n - max_lookback, 0), n) for n in range(1, size)),
        ]
        scores = [float(rng.randrange(4)) for _ in parents]
        messages += [
            (conv_id, n, parents[n], "user", str(n), scores[n]) for n in range(size)
        ]
        paths = [[0]]
        for node in range(1, size):
            paths.append([*paths[parents[node]], node])
        branches = [path for path in paths if path[-1] not in parents]
        branches.sort(
            key=lambda path: (-sum(scores[n] for n in path) / len(path), -len(path))
        )
        expected += [
            (conv_id, n + 1, list(map(str, path)))
            for n, path in enumerate(branches[:2])
        ]
    assert (
        collect_turn_texts(
            format_best_branches(create_local_df(spark, messages, SCHEMA), 2)
        )
        == expected
    )


@pytest.mark.parametrize("large_tree", [0, reply_trees.LARGE_TREE])
def test_handles_malformed_trees(spark, monkeypatch, large_tree):
    monkeypatch.setattr(reply_trees, "LARGE_TREE", large_tree)
    messages = [
        (None, 1, 99, "user", "orphan", None),
        (None, 2, 1, "assistant", "worse twin", 1.0),
        (None, 2, 1, "assistant", "better twin", 2.0),
        (None, None, 2, "user", "no id", 9.0),
        (5, 1, 2, "user", "cycle", 1.0),
        (5, 2, 1, "user", "cycle", 1.0),
        (5, 3, 2, "user", "below the cycle", 1.0),
        (5, 4, 4, "user", "own parent", 1.0),
        (5, 6, None, None, None, float("nan")),
    ]
    chats_df = format_best_branches(create_local_df(spark, messages, SCHEMA), 9)
    assert collect_turn_texts(chats_df) == [
        (None, 1, ["orphan", "better twin"]),
        (5, 1, [""]),
    ]
    assert collect_rows(chats_df, "score") == [(0.0,), (1.0,)]


def test_text_round_trips_and_loss_mask_covers_only_assistant_turns(spark):
    fragments = [
        *TEMPLATE.controls,
        "\\",
        "<",
        "/s>",
        "<\\/s>",
        "\n",
        "😀",
        "\ufeff",
        "$1",
        "",
    ]
    texts = [
        *map("".join, itertools.product(fragments, repeat=2)),
        "long </s> " * 50_000,
    ]
    logs = [[(text, text), ("assistant", text), ("assistant", "ok")] for text in texts]
    rows = [
        (n, turn, *message)
        for n, log in enumerate(logs)
        for turn, message in enumerate(log)
    ]
    turns_df = add_conflicting_columns(
        create_local_df(spark, rows[::-1], SCHEMAS["conversations"])
    )
    chats_df = format_logs(turns_df)
    loss_text_col = TEMPLATE.masked_text(chats_df.formatted, chats_df.loss_spans)
    parsed_df = chats_df.select(
        "conv_id", "formatted", TEMPLATE.parse(chats_df.formatted), loss_text_col
    )
    assert "Python" not in parsed_df._jdf.queryExecution().executedPlan().toString()
    for (n, formatted, parsed, masked), log in zip(
        sorted(parsed_df.collect()), logs, strict=True
    ):
        assert (parsed, masked) == (log, texts[n] + "ok")
        assert [formatted.count(control) for control in TEMPLATE.controls] == [
            3,
            3,
            3,
            0,
            0,
            0,
            0,
        ]


def test_format_logs_emits_one_turn_per_row(spark):
    rows = [
        (1, None, "user", "d"),
        (1, 0, "user", "b"),
        (1, 0, "user", "a"),
        (1, 7, None, None),
    ]
    turns_df = create_local_df(
        spark, [*rows, rows[1], (2, 3, "assistant", "x")], SCHEMAS["conversations"]
    )
    chats_df = format_logs(turns_df, loss_on_turn_end=True)
    assert collect_turn_texts(chats_df) == sort_rows(
        [(1, 1, ["a", "b", "b", "", "d"]), (2, 1, ["x"])]
    )
    assert chats_df.filter("conv_id = 2").first().loss_spans == [(25, len("x</s>"))]
    plan = chats_df.select("*")._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1


def test_masked_text_handles_very_long_conversation(spark):
    n_turns = 200_000
    turn = "é question 😀 answer "
    starts = F.sequence(F.lit(11), F.lit(n_turns * len(turn)), F.lit(len(turn)))
    spans = F.transform(
        starts, lambda start: F.struct(start.alias("start"), F.lit(8).alias("length"))
    )
    chat_df = create_local_df(spark, [(turn * n_turns,)], "formatted string")
    [masked] = chat_df.select(TEMPLATE.masked_text(chat_df.formatted, spans)).first()
    assert masked.split("😀 answer") == [""] * (n_turns + 1)


def test_empty_input_returns_no_conversations(spark):
    assert format_best_branches(create_local_df(spark, [], SCHEMA)).count() == 0
    assert (
        format_logs(create_local_df(spark, [], SCHEMAS["conversations"])).count() == 0
    )


def test_template_rejects_ambiguous_control_tokens():
    with pytest.raises(ValueError):
        ChatTemplate(turn_end="##")
