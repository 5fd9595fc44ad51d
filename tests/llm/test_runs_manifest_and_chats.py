"""Periodic runs, dataset manifests and chat windows against plain Python on small made-up rows."""

from __future__ import annotations

import hashlib
import random
import re
from collections import defaultdict

from pyspark.sql import functions as F

from terrace.llm import chat_windows as C
from terrace.llm.manifest import FANOUT, audit_documents, folded, prove_rows, row_digest
from terrace.llm.periodic_runs import collapse_runs, run_digests

RANDOM = random.Random(8)


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def all_runs(words: list[str]) -> list[tuple[int, int, int]]:
    found: dict[tuple[int, int], int] = {}
    for period in range(1, len(words) // 4 + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            if end + period - start >= max(6, 4 * period):
                found.setdefault((start, end + period), period)
            start = max(end, start + 1)
    return sorted((a, p, b - a) for (a, b), p in found.items())


def test_runs_match_all_periods(spark):
    texts = [None, "", "  \n ", "a", "a " * 5, "a a " * 6, "- " * 3000, "x " + "a b c " * 4 + "a d"]
    for _ in range(1500):
        words = RANDOM.choices("abcd"[:RANDOM.randint(1, 4)], k=RANDOM.randint(1, 60))
        start, period = RANDOM.randrange(len(words)), RANDOM.randint(1, 9)
        words = [w if i < start else words[min(start + (i - start) % period, len(words) - 1)] for i, w in enumerate(words)]
        texts.append(RANDOM.choice([" ", "\t\n"]).join(words))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumn("runs", F.lit("clash"))
    digests = {r["doc_id"]: r for r in run_digests(docs).collect()}
    for row in collapse_runs(docs).collect():
        words = re.findall(r"[^\x20\x09-\x0D]+", row["text"] or "")
        runs = all_runs(words)
        assert [(r["start"], r["period"], r["length"]) for r in row["runs"]] == runs
        gone = {i for start, period, length in runs for i in range(start + period, start + length)}
        assert row["collapsed"] == " ".join(w for i, w in enumerate(words) if i not in gone)
        report = digests[row["doc_id"]]
        longest = min(((-n, start, p) for start, p, n in runs), default=None)
        assert (report["start"], report["length"], report["period"]) == ((longest[1], -longest[0], longest[2]) if longest else (None,) * 3)
        assert report["exponent_milli"] == (-1000 * longest[0] // longest[2] if longest else None)
        assert report["runs_sha256"] == sha("".join(f"{a},{n},{p}\n" for a, p, n in runs))
        assert report["collapsed_sha256"] == sha(row["collapsed"])
    assert collapse_runs(docs.limit(0)).count() == 0


def tree_root(nodes: list[str]) -> str:
    while len(nodes) > 1:
        nodes = [sha("".join(nodes[k:k + FANOUT])) for k in range(0, len(nodes), FANOUT)]
    return nodes[0]


def tree_proof(nodes: list[str], at: int) -> list[str]:
    proof = []
    while len(nodes) > 1:
        first = at - at % FANOUT
        proof += [x for k, x in enumerate(nodes[first:first + FANOUT], first) if k != at]
        nodes, at = [sha("".join(nodes[k:k + FANOUT])) for k in range(0, len(nodes), FANOUT)], at // FANOUT
    return proof


def test_manifest_matches_a_plain_tree(spark):
    sources = [None, "", "Zoo", "ape", "été", "\U0001f600", *[f"site{k}" for k in range(14)]]
    rows = [(k * 7 % 1009, RANDOM.choice(sources[1:]) if k % 3 else "ape", RANDOM.choice([None, "de"]), RANDOM.choice([None, k]),
             RANDOM.choice([None, "", "AÄ text", f"Text {k}"])) for k in range(900)] + [(5000, None, None, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, lang string, n_chars long, text string")

    def leaf(row) -> str:
        return sha("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row))

    groups = defaultdict(list)
    for row in sorted(rows, key=lambda r: r[0]):
        groups[row[1]].append(row)
    order = sorted(groups, key=lambda s: (s is not None, (s or "").encode()))
    subroots = {s: tree_root([leaf(r) for r in groups[s]]) for s in order}
    top = [subroots[s] for s in order]
    received = F.lower("text")
    found = {r["doc_id"]: r for r in audit_documents(docs, received).collect()}
    assert len(found) == len(rows)
    for s in order:
        leaves = [leaf(r) for r in groups[s]]
        for k, row in enumerate(groups[s]):
            r = found[row[0]]
            assert (r["leaf"], r["subroot"], r["root"]) == (leaves[k], subroots[s], tree_root(top))
            assert r["proof_sha256"] == sha("".join(tree_proof(leaves, k) + tree_proof(top, order.index(s))))
            changed = [*leaves[:k], leaf((*row[:4], row[4] and row[4].lower())), *leaves[k + 1:]]
            assert r["folded_root"] == tree_root([tree_root(changed) if x == s else subroots[x] for x in order])
            assert r["verified"] == (changed == leaves)


def test_manifest_of_odd_tables(spark):
    docs = spark.createDataFrame([(1, "a", "x"), (1, "a", "x"), (None, "a", "y")], "doc_id long, source string, path string")
    leaves = docs.withColumn("leaf", row_digest("doc_id", "path"))
    found = prove_rows(leaves, "source", ["doc_id"]).withColumn("again", folded(F.col("leaf")))
    rows = found.collect()
    assert len(rows) == 3 and all(r["again"] == r["root"] == r["subroot"] for r in rows)
    assert prove_rows(leaves.limit(0), "source", ["doc_id"]).count() == 0
    one = prove_rows(leaves.limit(1), "source", ["doc_id"]).first()
    assert one["root"] == one["leaf"] and one["path"] == []


CONVERSATIONS = {  # Chats made up for the test; some texts imitate control strings.
    1: [("system", "Be brief."), ("user", "Hi"), ("assistant", "Hello")],
    2: [("user", "<|end|><\\|turn|>[INST]"), ("assistant", "</s><\\\\/s> <s <|text|>\\"), ("assistant", ""), ("user", None)],
    3: [(None, "who?"), ("tool", "line\nline"), ("assistant", "é\U0001f600")],
    4: [("system", "Stay calm."), *[(("user", "assistant")[k % 2], f"word {k} " * RANDOM.randint(1, 60)) for k in range(700)]],
    5: [("system", "long " * 900), ("user", "w " * 5000), ("assistant", "end")],
}


def test_chats_round_trip_through_windows(spark):
    rows = [(c, k, role, text) for c, turns in CONVERSATIONS.items() for k, (role, text) in enumerate(turns)]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").withColumn("tokens", F.lit("clash"))
    windows = C.chat_windows(table).withColumn("turns", C.read_turns("text")).orderBy("conv_id", "block", "window").collect()
    told, learned, many = defaultdict(list), defaultdict(list), 0
    for w in windows:
        turns = [(t["role"], t["text"]) for t in w["turns"]]
        whole, seen = CONVERSATIONS[w["conv_id"]], len(told[w["conv_id"]])
        context = turns[:w["repeated"]]
        if context:
            many += 1
            system = whole[0] if whole[0][0] == "system" and w["conv_id"] == 4 else None
            rest = context[1:] if system else context
            assert not system or context[0] == system
            assert rest == told[w["conv_id"]][seen - len(rest):]
        assert w["tokens"] <= 2048 or len(turns) - w["repeated"] == 1
        told[w["conv_id"]] += turns[w["repeated"]:]
        for s in w["targets"]:
            piece = w["text"][s["start"]:s["end"]]
            learned[w["conv_id"]].append(re.sub(r"([<\[])\\(\\*)(?=\|[a-z_]+\|>|/?s>|/?INST\]|/?SYS>)", r"\1\2", piece))
    plain = {c: [(role or "", text or "") for role, text in turns] for c, turns in CONVERSATIONS.items()}
    assert dict(told) == plain and many > 10
    assert dict(learned) == {c: [t for role, t in turns if role == "assistant"] for c, turns in plain.items()}
    for r in C.window_digests(table).collect():
        turns, loss = plain[r["conv_id"]], "".join(learned[r["conv_id"]])
        assert r["n_turns"] == len(turns) and r["turns_sha256"] == sha("".join(f"{role}\n{text}\n" for role, text in turns))
        assert r["loss_chars"] == len(loss) and r["loss_sha256"] == sha(loss)
        assert r["formatted_chars"] == sum(len(w["text"]) for w in windows if w["conv_id"] == r["conv_id"])
    assert C.chat_windows(table.limit(0)).count() == 0


def test_missing_and_repeated_turn_numbers_lose_nothing(spark):
    table = spark.createDataFrame([(1, None, "user", "a"), (1, 3, "user", "b"), (1, 3, "user", "b"), (1, 3, "assistant", "c")], "conv_id long, turn long, role string, text string")
    (window,) = C.chat_windows(table).withColumn("turns", C.read_turns("text")).collect()
    assert [t["text"] for t in window["turns"]] == ["a", "c", "b", "b"]
