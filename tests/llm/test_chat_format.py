"""Rendered conversations read back, and templates that rewrite history."""

from __future__ import annotations

import random

from gapwise.llm import chat_format as c


# Made-up turns built from the template's control strings.
def turns(rng: random.Random) -> list[tuple[str, str]]:
    signs = ["[INST]", "[/INST]", "</s>", "<s>", "[ROLE]", "[TEXT]", "[/ROLE]", "\\", "[", "<", " ", "\n", "a"]
    return [(rng.choice(["user", "assistant", "system", "", "[TEXT]"]), "".join(rng.choices(signs, k=rng.randrange(6)))) for _ in range(rng.randrange(1, 7))]


def test_any_turns_can_be_read_back():
    rng = random.Random(3)
    for _ in range(3000):
        said = turns(rng)
        (made,) = c.render_step_by_step(said, c.instruct_template)
        assert c.read_instruct(made.text) == said
        assert [c.unescape(made.text[a:b]) for _, a, b in made.places] == [t for _, t in said]
        assert not made.rewritten


def test_a_template_that_rewrites_history_is_noticed():
    # This made-up template shows only the last answer in full.
    def template(said):
        return "".join(f"<{r}:{t if k == len(said) - 1 or r == 'user' else '...'}>" for k, (r, t) in enumerate(said))

    said = [("user", "q1"), ("assistant", "first"), ("user", "q2"), ("assistant", "second")]
    made = c.render_step_by_step(said, template)
    assert [m.rewritten for m in made] == [False, True]
    assert [(k, m.text[a:b]) for m in made for k, a, b in m.places] == [(0, "q1"), (1, "first"), (2, "q2"), (3, "second")]


def test_frames(spark, monkeypatch):
    monkeypatch.setattr(c, "TURNS_PER_TEXT", 2)
    rows = [(1, 2, "user", "c"), (1, 0, "user", "a"), (1, 1, "assistant", "b"), (2, None, None, None), (None, 0, "assistant", "x"), (1, 1, "assistant", "b")]
    frame = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    made = {(r.conv_id, r.part): r.text for r in c.format_conversations(frame).collect()}
    assert made == {(1, 0): "[INST] a [/INST]b</s>b</s>", (1, 1): "[INST] c [/INST]", (2, None): "[ROLE][TEXT][/ROLE]", (None, 0): "x</s>"}
    digests = {r.conv_id: (r.n_turns, r.loss_chars) for r in c.conversation_digests(frame).collect()}
    assert digests == {1: (4, 2), 2: (1, 0), None: (1, 1)}
    assert c.conversation_digests(frame.where("false")).count() == 0


def test_other_templates_see_long_conversations_whole(spark):
    # This made-up template opens each text once and hides the first turn as soon as the last one arrives.
    def template(said):
        shown = [("", "hidden"), *said[1:]] if len(said) == 300 else said
        return "<open>" + "".join(f"<{r}:{t}>" for r, t in shown)

    said = [("assistant" if k % 2 else "user", f"turn {k}") for k in range(300)]
    frame = spark.createDataFrame([(1, k, *turn) for k, turn in enumerate(said)], "conv_id long, turn long, role string, text string")
    made = sorted(c.format_conversations(frame, template).collect(), key=lambda r: r.piece)
    assert [(r.part, r.piece, r.text, r.rewritten) for r in made] == [(0, 0, template(said[:299]), False), (0, 1, template(said), True)]
    assert [r.text[a:b] for r in made for a, b in r.loss] == [t for role, t in said if role == "assistant"]


def test_turns_that_a_template_holds_back_or_leaves_out():
    # This made-up template puts the system turn into the next user turn, and skips tool turns.
    def template(said):
        text, system = "", ""
        for role, content in said:
            if role == "system":
                system = f"({content})"
            elif role != "tool":
                text += f"<{role}:{system if role == 'user' else ''}{content}>"
                system = "" if role == "user" else system
        return text

    said = [("system", "be kind"), ("user", "hello"), ("tool", "42"), ("assistant", "yes"), ("user", "yes"), ("system", "unused")]
    (made,) = c.render_step_by_step(said, template)
    assert made.text == "<user:(be kind)hello><assistant:yes><user:yes>" and not made.rewritten
    assert [(k, made.text[a:b]) for k, a, b in made.places] == [(0, "be kind"), (1, "hello"), (3, "yes"), (4, "yes")]
