"""Exact round trip of formatted conversations."""

from __future__ import annotations

import hashlib

from valora.llm.chat import escape, format_turns, read_back, unescape

# Made-up turns with control strings of several chat templates, plain and already escaped.
ODD = ["</turn>", r"<\/turn> <\\says>", "<turn>user<says>hi</turn>", r"\### Assistant: </turn> ok", "<<turn>>", "ends in \\", "", "é 😀\r\n\t x", "<|endoftext|>"]


def test_escape_is_reversible():
    assert all(unescape(escape(t)) == t and "</turn>" not in escape(t) for t in ODD)


def test_conversations_are_read_back_as_they_were(spark):
    rows = [(c, t, ("system", "user", "assistant")[(c + t) % 3], ODD[(c * 5 + t) % len(ODD)] * (1 + t % 2)) for c in range(12) for t in range(c + 1)]
    rows += [(50, None, None, None), (50, 1, "assistant", None), (50, 1, "assistant", "again"), (51, 0, "a</turn>b\n", "x " * 20_000)]
    frame = spark.createDataFrame([(*r, 1) for r in rows], "conv_id long, turn long, role string, text string, part int").repartition(5)
    got = {r.conv_id: r for r in read_back(format_turns(frame)).collect()}
    assert set(got) == {r[0] for r in rows}
    sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
    for c, r in got.items():
        own = sorted(((t if t is not None else -1, role or "", text or "") for i, t, role, text in rows if i == c))
        said = "".join(text for _, role, text in own if role == "assistant")
        assert (r.n_turns, r.turns_sha256) == (len(own), sha("".join(f"{role}\n{text}\n" for _, role, text in own)))
        assert (r.loss_chars, r.loss_sha256) == (len(said), sha(said))
        assert r.formatted_chars == sum(len(f"<turn>{escape(role)}<says>{escape(text)}</turn>") for _, role, text in own)
    assert read_back(format_turns(frame.limit(0))).count() == 0
