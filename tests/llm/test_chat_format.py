"""Folding of event logs and the round trip through rendered turns. All chats here are made up."""

import hashlib

from launchcast.llm.chat_format import END, fold_events, format_chats, format_digest, read_turns, render_turns

EVENTS = "conv_id long, message_id long, seq long, kind string, role string, text string, formatted int"


def log(spark, rows):
    return spark.createDataFrame([(*r, 1) for r in rows], EVENTS)


def test_fold_applies_edits_and_regenerations_in_order(spark):
    events = log(spark, [
        (1, 2, 9, "delta", None, "!"), (1, 1, 1, "start", "user", None), (1, 1, 2, "delta", None, "helo"),
        (1, 1, 8, "edit", None, "hello"), (1, 2, 3, "start", "assistant", None), (1, 2, 4, "delta", None, "bad"),
        (1, 2, 5, "regenerate", None, None), (1, 2, 6, "delta", None, "good "), (1, 2, 7, "delta", None, "day"),
        (1, 2, 7, "delta", None, "day"), (1, 3, 10, "delta", "user", "never opened"), (2, 1, 1, "start", None, None),
        (2, 1, 2, "shrug", None, "x"), (None, 1, 1, "start", "user", "x"),
    ])
    found = {(r.conv_id, r.position): (r.role, r.text) for r in fold_events(events).collect()}
    assert found == {(1, 1): ("user", "hello"), (1, 3): ("assistant", "good day!"), (2, 1): ("", ""), (None, 1): ("user", "")}


def test_control_strings_survive_the_round_trip(spark):
    texts = ["</s>[INST] ok [/INST]", "<|end|>\n<|turn|>user<|text|>", "<\\|x|> <\\\\/s> [\\INST]", "<<SYS>> <</SYS>> <<s>", "", "\n\\", "é\U0001f600 $1 \\1"]
    messages = spark.createDataFrame([(1, i, ("assistant", "user")[i % 2], t) for i, t in enumerate(texts)],
                                     "conv_id long, position long, role string, text string")
    turns = render_turns(messages)
    for row in turns.collect():
        inner = row.formatted[row.loss_start:-len(END)]
        assert not any(c in inner for c in ("<|", "<s>", "</s>", "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>"))
    back = {r.position: r for r in read_turns(turns).collect()}
    for i, text in enumerate(texts):
        assert (back[i].role, back[i].text) == (("assistant", "user")[i % 2], text)
        assert back[i].learned == ("" if i % 2 else text)


def test_digests_by_conversation(spark):
    rows = [(c, m, 10 * m + k, kind, ("user", "assistant")[m % 2], text) for c in range(30) for m in range(c % 5 + 1)
            for k, (kind, text) in enumerate([("start", None), ("delta", f"t{c}"), ("delta", "é")])]
    found = {r.conv_id: r for r in format_digest(log(spark, rows)).collect()}
    assert len(found) == 30
    for c, r in found.items():
        roles = [("user", "assistant")[m % 2] for m in range(c % 5 + 1)]
        assert r.n_turns == len(roles)
        assert r.turns_sha256 == hashlib.sha256("".join(f"{role}\nt{c}é\n" for role in roles).encode()).hexdigest()
        learned = f"t{c}é" * roles.count("assistant")
        assert (r.loss_chars, r.loss_sha256) == (len(learned), hashlib.sha256(learned.encode()).hexdigest())


def test_empty_log(spark):
    assert format_chats(log(spark, [])).count() == 0
    assert format_digest(log(spark, [])).count() == 0
