"""Near copies, repeated lines, benchmark passages, shards and packed sequences against plain Python.

All texts are made up from a fixed random source.
"""

from __future__ import annotations

import os
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from terrace.llm.components import connected_classes
from terrace.llm.decontamination import find_contamination, remove_contaminated, words_hit
from terrace.llm.near_duplicates import aligned_similarity, drop_near_duplicates, near_duplicates
from terrace.llm.packing import default_ranks_file, pack_documents
from terrace.llm.repeated_lines import drop_repeated_lines, repeated_lines
from terrace.llm.sharding import assign_shards

RANDOM = random.Random(3)
WORDS = ["".join(RANDOM.choices("abcdefghijklmnop", k=RANDOM.randint(2, 9))) for _ in range(3000)]


def prose(n: int) -> list[str]:
    return RANDOM.choices(WORDS, k=n)


def test_alignment_counts_shared_shingles_in_order():
    a = np.arange(1, 401, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    changed, moved = a.copy(), np.concatenate([a[200:], a[:200]])
    changed[100] = 1
    assert aligned_similarity(a, a, 0.8) == 1
    assert aligned_similarity(a, changed, 0.8) == pytest.approx(391 / 401)
    assert aligned_similarity(a, np.delete(a, range(50, 90)), 0.8) == pytest.approx(352 / 400)
    assert aligned_similarity(a, moved, 0.8) == 0
    assert aligned_similarity(a, a[:200], 0.8) == 0
    assert aligned_similarity(a[:3], a[:4], 0.8) == 0


def test_near_copies_form_classes(spark):
    base, chain = prose(300), prose(400)
    near = [base[:], base[:], base[:]]
    near[1][40] = "changed"
    near[2].insert(200, "added")
    steps = [chain]
    for k in range(4):  # Each step is near the one before, the ends are far apart.
        steps.append([w if not 60 * k < i <= 60 * k + 40 else f"new{i}" for i, w in enumerate(steps[-1])][: 400])
    texts = [" ".join(x) for x in [*near, prose(300), prose(300)]] + [None, None, "", "", "two words", "Two, words!", "***", "****"]
    texts += [" ".join(x) for x in steps]
    docs = spark.createDataFrame([*enumerate(texts), (0, texts[0])], "doc_id long, text string").withColumn("node", F.lit("clash"))
    classes = defaultdict(list)
    for row in near_duplicates(docs).collect():
        classes[row["class_id"]].append(row["doc_id"])
    assert sorted(classes[0]) == [0, 0, 1, 2]
    assert [sorted(classes[k]) for k in (3, 4, 7, 9, 11, 12)] == [[3], [4], [7, 8], [9, 10], [11], [12]]
    kept = drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(r["doc_id"] for r in kept.collect()) == sorted(classes)
    assert near_duplicates(docs.limit(0)).count() == 0 == drop_near_duplicates(docs.limit(0)).count()


def test_similar_pages_of_one_template_are_all_found(spark):
    template, pages = prose(340), []
    for _ in range(100):  # Two pages of a pair are just over 0.8 similar, any others 0.72.
        own = prose(60)
        pages += [template[:200] + body + template[200:] for body in (own, own[:27] + prose(33))]
    docs = spark.createDataFrame([(k, " ".join(x)) for k, x in enumerate(pages)], "doc_id long, text string")
    assert {r["doc_id"]: r["class_id"] for r in near_duplicates(docs).collect()} == {k: k - k % 2 for k in range(200)}


def test_classes_of_links(spark):
    links = [(k, k + 1) for k in range(20)] + [(100, k) for k in range(101, 140)] + [(7, 3)]
    found = {r["node"]: r["class"] for r in connected_classes(spark.createDataFrame(links, "a long, b long")).collect()}
    assert len({found[k] for k in range(21)}) == 1 and len({found[k] for k in range(100, 140)}) == 1
    assert len(set(found.values())) == 2 and len(found) == 61


def distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def edited(line: str, edits: int) -> str:
    for _ in range(edits):
        k = RANDOM.randrange(len(line))
        line = line[:k] + RANDOM.choice(["", "é", line[k] + "z"]) + line[k + 1:]
    return line


def test_line_links_match_all_distances(spark):
    seeds = [" ".join(prose(n))[:n * 4 + 20] for n in (3, 4, 5, 6, 9)]
    lines = [edited(RANDOM.choice(seeds), RANDOM.randrange(4)) for _ in range(150)] + ["short", "shore", "  ", ""]
    docs = spark.createDataFrame([(k, "\n".join(lines[4 * k:4 * k + 4])) for k in range(39)] + [(90, None), (91, "")], "doc_id long, text string")
    different = [x for x in dict.fromkeys(lines) if len(x) >= 20]
    links = Counter(a for a in different for b in different if a != b and abs(len(a) - len(b)) <= 2 and distance(a, b) <= 2)
    first = {}
    for k, line in enumerate(lines):
        first.setdefault(line, (k // 4, k % 4))
    rows = repeated_lines(docs).collect()
    assert len(rows) == 152
    for r in rows:
        line = lines[4 * r["doc_id"] + r["line_no"]]
        assert r["n_links"] == links[line]
        assert (r["first_doc_id"], r["first_line_no"]) == first[line]
        earlier = len(line) >= 20 and any(a != line and first[a] < first[line] and distance(a, line) <= 2 for a in different)
        assert r["kept"] == ((r["doc_id"], r["line_no"]) == first[line] and not earlier)


def test_short_lines_have_classes_by_exact_text(spark):
    texts = ["Read more\nHome", "Read more\nRead mole", "Home\nHome"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {(r["doc_id"], r["line_no"]): (r["first_doc_id"], r["first_line_no"], r["n_links"], r["kept"]) for r in repeated_lines(docs).collect()}
    assert found == {
        (0, 0): (0, 0, 0, True), (0, 1): (0, 1, 0, True), (1, 0): (0, 0, 0, False),
        (1, 1): (1, 1, 0, True), (2, 0): (0, 1, 0, False), (2, 1): (0, 1, 0, False)}
    assert [r["text"] for r in drop_repeated_lines(docs).orderBy("doc_id").collect()] == texts


def test_boilerplate_lines_go_and_copies_stay_whole(spark):
    notice = "This notice stands under every page of the site."
    bodies = ["\n".join(" ".join(prose(30)) for _ in range(8)) for _ in range(3)]
    texts = [f"{b}\n{notice}" for b in bodies] + [bodies[0], None, ""]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumn("line_no", F.lit("clash"))
    out = drop_repeated_lines(docs)
    assert out.columns == docs.columns
    assert [r["text"] for r in out.orderBy("doc_id").collect()] == [texts[0], bodies[1], bodies[2], bodies[0], None, ""]
    assert drop_repeated_lines(docs.limit(0)).count() == 0


def test_shared_passages_go_whatever_share_they_make_up(spark):
    def lines(n):
        return [" ".join(prose(20)) for _ in range(n)]

    passage, page, own = lines(3), lines(10), lines(7)
    texts = [passage + lines(7), own[:4] + passage + own[4:], page, page[:9] + lines(1), page[5:] + page[:5], page[2:5]]
    docs = spark.createDataFrame([(k, "\n".join(x)) for k, x in enumerate(texts)], "doc_id long, text string")
    left = [texts[0], own, page, texts[3], [], []]  # Only the near copy in the same order stays whole.
    assert [r["text"] for r in drop_repeated_lines(docs).orderBy("doc_id").collect()] == ["\n".join(x) for x in left]


def test_contamination_matches_plain_python(spark):
    def words(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))

    items = {"q1": prose(25), "q2": prose(10), "q3": prose(3), "q4": prose(12), "q5": []}
    items["q6"] = items["q1"][5:20]
    texts = [None, "", "a b", " ".join(items["q3"]), " ".join(items["q3"]).upper() + "!" + " ".join(prose(20))]
    for _ in range(30):
        part = RANDOM.choice([items["q1"], items["q2"], items["q4"]])
        start = RANDOM.randrange(8)
        texts.append(" ".join(prose(RANDOM.randrange(20)) + part[start:start + RANDOM.randrange(5, 20)] + prose(5) + part[:10]))
    bench = spark.createDataFrame([(k, " ".join(v)) for k, v in items.items()] + [("q7", None), ("q1", " ".join(items["q1"]))], "item_id string, text string")
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumn("items", F.lit("clash"))
    for block in (32 << 20, 100):
        for row in find_contamination(docs, bench, block_bytes=block).collect():
            own, hit, found = words(texts[row["doc_id"]]), set(), set()
            for name, passage in items.items():
                size = min(10, len(passage))
                windows = {tuple(passage[i:i + size]) for i in range(len(passage) - size + 1)} if size else set()
                for i in range(len(own) - size + 1):
                    if tuple(own[i:i + size]) in windows:
                        hit |= set(range(i, i + size))
                        found.add(name)
            assert row["n_words"] == len(own)
            assert {k for m in row["matches"] for k in range(m["start"], m["start"] + m["length"])} == hit
            assert row["items"] == sorted(found)
            for m in row["matches"]:
                passage = own[m["start"]:m["start"] + m["length"]]
                assert passage == items[m["item"]][m["item_start"]:m["item_start"] + m["length"]]
                for longer in (own[max(m["start"] - 1, 0):m["start"] + m["length"]], own[m["start"]:m["start"] + m["length"] + 1]):
                    n = len(longer)
                    assert n == m["length"] or not any(longer == x[i:i + n] for x in items.values() for i in range(len(x)))
    clean = remove_contaminated(docs, bench)
    assert clean.columns == docs.columns and {0, 1, 2} <= {r["doc_id"] for r in clean.collect()}
    assert find_contamination(docs, bench.limit(0)).where(F.size("items") > 0).count() == 0


def test_touching_passages_of_two_items_stay_apart(spark):
    a, b = prose(14), [*"uvwxyz", *prose(8)]
    both = a[4:] + b[:6]
    bench = spark.createDataFrame([("a", " ".join(a)), ("b", " ".join(b)), ("both", " ".join(both))], "item_id string, text string")
    docs = spark.createDataFrame([(0, " ".join(a + b)), (1, "so " * 30 + " ".join(["x"] * 50))], "doc_id long, text string")
    rows = find_contamination(docs, bench).select("doc_id", "matches", words_hit(F.col("matches")).alias("hit")).orderBy("doc_id").collect()
    assert [tuple(m) for m in rows[0]["matches"]] == [(0, 14, "a", 0), (4, 16, "both", 0), (14, 14, "b", 0)]
    assert [r["hit"] for r in rows] == [28, 0]
    repeated = spark.createDataFrame([("x", " ".join(["x"] * 30))], "item_id string, text string")
    found = find_contamination(docs, repeated).where("doc_id = 1").select(words_hit(F.col("matches"))).first()[0]
    assert found == 50


def test_shards_are_even_and_slots_have_no_gaps(spark):
    rows = [(k % 700 if k % 3 else None, k % 5) for k in range(2003)]
    items = spark.createDataFrame(rows, "doc_id long, size long").withColumn("shard", F.lit("clash"))
    found = defaultdict(list)
    for r in assign_shards(items, ["doc_id", "size"], 7).collect():
        found[r["shard"]].append(r["slot"])
    assert sorted(found) == list(range(7))
    assert all(sorted(v) == list(range(len(v))) for v in found.values())
    assert max(map(len, found.values())) - min(map(len, found.values())) <= 1
    assert assign_shards(items.limit(0), ["doc_id"], 7).count() == 0


def test_few_rows_move_when_a_shard_is_added(spark):
    items = spark.range(20_000).withColumnRenamed("id", "doc_id")
    one, two = (assign_shards(items, ["doc_id"], n).select("doc_id", F.col("shard").alias(f"s{n}")) for n in (10, 11))
    assert one.join(two, "doc_id").where("s10 <> s11").count() < 20_000 * 0.4


def test_packed_pieces_round_trip(spark):
    tokenizers = pytest.importorskip("tokenizers")
    encoder = tokenizers.Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    texts = [None, "", "one", "<|endoftext|> 's     x\r\n\r\n  ñ日本\U0001f600 İ ̀a", "long " * 3000, *(" ".join(prose(RANDOM.randrange(900))) for _ in range(60))]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumn("start", F.lit("clash"))
    rows = pack_documents(docs, default_ranks_file(), capacity=256).collect()
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in rows:
        pieces[r["doc_id"]].append(r)
        sequences[r["sequence_id"]].append((r["offset"], r["length"]))
    for k, text in enumerate(texts):
        ids, at = np.array([*encoder.encode(text or "", add_special_tokens=False).ids, 1], "<u4"), 0
        for r in sorted(pieces[k], key=lambda r: r["start"]):
            assert r["start"] == at and r["doc_tokens"] == len(ids) and r["ids_crc32"] == zlib.crc32(ids[at:at + r["length"]].tobytes())
            at += r["length"]
        assert at == len(ids)
    for places in sequences.values():
        at = 0
        for offset, length in sorted(places):
            assert offset == at
            at += length
        assert at <= 256
    assert len(sequences) <= sum(r["length"] for r in rows) / 256 * 1.02 + 1
    assert pack_documents(docs.limit(0), default_ranks_file()).count() == 0
