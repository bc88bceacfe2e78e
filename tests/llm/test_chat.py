"""Windows read back as the conversations they were made of."""

from __future__ import annotations

import base64
import hashlib
from collections import defaultdict

import tiktoken

from fleetpulse.llm.chat import format_windows, read_windows
from fleetpulse.llm.packing import PATTERN
from fleetpulse.llm.queries import formatted_digests


def conversations(df) -> dict:
    out = defaultdict(list)
    key = lambda r: tuple((x is not None, x) for x in (r.turn, r.role or "", r.text or ""))
    for r in sorted(df.collect(), key=key):
        out[r.conv_id].append((r.role or "", r.text or ""))
    return out


def test_digests_match_the_input(spark, odd, sf01):
    for folder in (odd, sf01):
        turns = spark.read.parquet(f"{folder}/conversations.parquet")
        want = conversations(turns)
        rows = formatted_digests(turns).collect()
        assert len(rows) == len(want)
        for r in rows:
            said = "".join(f"{a}\n{b}\n" for a, b in want[r.conv_id])
            target = "".join(b for a, b in want[r.conv_id] if a == "assistant")
            assert (r.n_turns, r.turns_sha256) == (len(want[r.conv_id]), hashlib.sha256(said.encode()).hexdigest())
            assert (r.loss_chars, r.loss_sha256) == (len(target), hashlib.sha256(target.encode()).hexdigest())


def test_windows_keep_to_the_budget_and_repeat_the_system_turn(spark):
    # Made up: a long chat whose texts hold marks of turns, backslashes and odd roles.
    marks = ["\\", "### user: ", "</turn>\n", "#", "<", "a: b", "😀", ""]
    rows = [(1, 0, "system", "Be brief.", 0)] + [
        (1, i, ("user", "assistant", "tool: x\\", None)[i % 4], marks[i % 8] * (i % 5) + "x" * (i * 37 % 150), 0) for i in range(1, 120)
    ]
    rows += [(2, None, None, None, 0), (2, 3, "assistant", "y" * 9000, 0), (2, 3, "assistant", "y" * 9000, 0)]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, window int")
    windows = format_windows(turns, budget=300, history=80).collect()
    long_chat = [w for w in windows if w.conv_id == 1]
    assert len(long_chat) > 5
    assert all(w.n_tokens <= 300 for w in long_chat)
    assert all(w.text.startswith("### system: Be brief.</turn>\n") for w in long_chat)
    assert any(w.repeated_chars > len("### system: Be brief.</turn>\n") for w in long_chat)
    want = conversations(turns)
    for r in read_windows(format_windows(turns, budget=300, history=80)).collect():
        assert [tuple(t) for t in r.turns] == want[r.conv_id]
        assert r.targets == [b for a, b in want[r.conv_id] if a == "assistant"]
    assert format_windows(turns.limit(0)).collect() == []


def test_no_script_exceeds_the_budget(spark, tokenizer_dir):
    # Made up: turns in Chinese, of which a token often covers a single byte.
    rows = [(1, i, ("user", "assistant")[i % 2], "漢字龘靐齉" * (i * 7 % 60)) for i in range(60)]
    windows = format_windows(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).collect()
    ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, open(f"{tokenizer_dir}/byte_bpe_50k.tiktoken", "rb"))}
    encoder = tiktoken.Encoding("check", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
    assert len(windows) > 5
    assert all(len(encoder.encode_ordinary(w.text)) <= w.n_tokens <= 2048 for w in windows)
