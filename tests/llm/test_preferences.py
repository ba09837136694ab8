"""Preference pairs on turns made up for the tests."""

from __future__ import annotations

from pulseboard.llm.preferences import format_preferences

TURNS = "conv_id long, turn long, role string, text string, prompt string"


def plain(turns):
    return "".join(f"<|turn|>{role or ''}\n{text or ''}<|end|>\n" for role, text in turns)


def test_pairs_equal_a_plain_rendering(spark):
    user, short, long = ("user", "héllo 💡?"), ("assistant", "ja"), ("assistant", "nein " * 50)
    versions = {
        1: ([user, short, user, long], [user, short, user, short]),
        2: ([user, short], [user, short]),  # equal
        3: ([user, short], [user, short, user]),  # one is the start of the other
        4: ([short], [long]),
        5: ([("user", None), (None, "x")], [("user", ""), (None, "y")]),
        6: ([user] * 30 + [long], [user] * 30 + [short]),
    }
    tables = []
    for side in (0, 1):
        rows = [(i, n, *t, "x") for i, both in versions.items() for n, t in enumerate(both[side])]
        rows += [rows[0], (90 + side, 0, "user", "one side only", None), (None, 0, "user", "no id", None)]
        tables.append(spark.createDataFrame(rows[::-1], TURNS))
    got = {r.conv_id: r for r in format_preferences(*tables).collect()}
    assert set(got) == set(versions)
    for i, (a, b) in versions.items():
        a, b = ([(r or "", t or "") for r, t in side] for side in (a, b))
        n = next((k for k, (x, y) in enumerate(zip(a, b, strict=False)) if x != y), min(len(a), len(b)))
        r = got[i]
        assert (r.prompt_turns, r.prompt) == (n, plain(a[:n]))
        for turns, text, mask in ((a[n:], r.chosen, r.chosen_mask), (b[n:], r.rejected, r.rejected_mask)):
            assert text == plain(turns)
            assert [text[s.start : s.end] for s in mask] == [
                t + "<|end|>\n" for role, t in turns if role == "assistant"
            ]


def test_empty_tables(spark):
    none = spark.createDataFrame([], TURNS)
    assert format_preferences(none, none).count() == 0
