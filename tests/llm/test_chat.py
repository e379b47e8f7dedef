"""Formatted conversations read back as they went in."""

import hashlib

from roadfeed.llm import chat

# Conversations made up for the test, some of them with markup that must survive.
TURNS = [
    (1, 0, "system", "be kind"), (1, 1, "user", "hi"), (1, 2, "assistant", "hello <|end|>"), (1, 3, "user", "more"),
    (1, 4, "assistant", "<\\|turn|> \\ <<| <|<| $1"), (2, 0, "user", None), (2, 1, None, "x\ny"),
    (3, 0, "assistant", ""), (4, None, "user", "<|text|>"), (4, None, "user", "<|text|>"), (None, 5, "assistant", "é"),
    (5, 1, "assistant", "b"), (5, 0, "<|turn|>\n", "</s>[INST] ok [/INST]"), (5, 1, "assistant", "a"),
]


def conversations():
    by_id = {}
    for conv, turn, role, text in TURNS:
        by_id.setdefault(conv, []).append((-1 if turn is None else turn, role or "", text or ""))
    return {k: [t[1:] for t in sorted(v)] for k, v in by_id.items()}


def turns(spark):
    return spark.createDataFrame([(*t, "clash") for t in TURNS],
                                 "conv_id long, turn int, role string, text string, formatted string")


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_read_back(spark):
    found = {r.conv_id: r for r in chat.chat_report(turns(spark)).collect()}
    for conv, said in conversations().items():
        loss = "".join(text for role, text in said if role == "assistant")
        r = found.pop(conv)
        assert (r.n_turns, r.turns_sha256) == (len(said), sha("".join(f"{a}\n{b}\n" for a, b in said)))
        assert (r.loss_chars, r.loss_sha256) == (len(loss), sha(loss))
    assert not found


def test_one_example_per_reply(spark):
    rows = chat.reply_examples(turns(spark)).where("conv_id = 1").orderBy("upto").collect()
    assert [r.upto for r in rows] == [3, 5] and [r.last for r in rows] == [False, True]
    assert rows[1].formatted.startswith(rows[0].formatted)
    assert [r.formatted[r.loss_start:r.loss_start + r.loss_chars] for r in rows] == [
        "hello <\\|end|>", "<\\\\|turn|> \\ <<\\| <\\|<\\| $1"]


def test_no_turns(spark):
    assert chat.chat_report(turns(spark).limit(0)).collect() == []
