from __future__ import annotations

import hashlib
import random

from tagwatch.llm import chat_format

TURNS = "conv_id long, turn int, role string, text string, valid int, turns string"


def summary(spark, rows):
    turns = spark.createDataFrame([(*row, 1, "x") for row in rows], TURNS)
    return {r.conv_id: r for r in chat_format.summarize(chat_format.format_conversations(turns)).collect()}


def test_turns_read_back_exactly(spark):
    # Made-up texts from pieces of control strings.
    choose = random.Random(3)
    pieces = ["<|turn|>", "<|end|>", "<|line|>", "<\\|end|>", "<\\\\|turn|>", "<", "|", "\\", "turn|>", "\n", "$1", "é", "\U0001f600", " hi"]
    rows = [(c, t, ["user", "assistant"][t % 2], "".join(choose.choice(pieces) for _ in range(choose.randrange(9)))) for c in range(60) for t in range(4)]
    found = summary(spark, choose.sample(rows, len(rows)))
    for conv in range(60):
        turns = [(role, text) for c, _, role, text in rows if c == conv]
        learned = "".join(text for role, text in turns if role == "assistant")
        row = found[conv]
        assert row.n_turns == 4 and row.valid
        assert row.turns_sha256 == hashlib.sha256("".join(f"{r}\n{t}\n" for r, t in turns).encode()).hexdigest()
        assert (row.loss_chars, row.loss_sha256) == (len(learned), hashlib.sha256(learned.encode()).hexdigest())


def test_order_of_roles(spark):
    talks = {1: ["system", "user", "assistant"], 2: ["user"], 3: ["assistant", "user"], 4: ["user", "user", "assistant"], 5: ["user", "assistant", "system"], 6: ["user", "robot"]}
    found = summary(spark, [(c, i, role, "hi") for c, roles in talks.items() for i, role in enumerate(roles)])
    assert [c for c, r in sorted(found.items()) if r.valid] == [1]


def test_odd_rows(spark):
    rows = [(1, 0, None, None), (1, 0, None, None), (None, None, "user", "x" * 200_000), (2, 1, "a\nb<|line|>", "")]
    found = summary(spark, rows)
    assert (found[1].n_turns, found[None].n_turns, found[2].n_turns) == (2, 1, 1)
    assert found[2].turns_sha256 == hashlib.sha256(b"a\nb<|line|>\n\n").hexdigest()
    assert summary(spark, []) == {}
