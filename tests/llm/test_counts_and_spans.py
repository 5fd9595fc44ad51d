"""Quality rules, URL filters, personal data, language and toxicity against plain Python on small rows.

All texts, addresses and numbers here are made up for the tests.
"""

from __future__ import annotations

import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from terrace.llm.jobs import URL_RULES
from terrace.llm.language_id import build_filter, gram_hashes, identify_languages, identify_texts, learn_languages
from terrace.llm.personal_data import KINDS, find_personal_data
from terrace.llm.quality_rules import judge_documents
from terrace.llm.toxicity import learn_toxicity, score_toxicity
from terrace.llm.url_filters import Rule, judge_urls

DOCS = "doc_id long, text string, kept string"
PROSE = "\n".join(" ".join(f"{a}{b}" for b in "abcdefghijklm") + "." for a in ("Ba", "Do", "Ke", "Li", "Mu", "Po"))
TEXTS = [
    None, "", " \t\n ", "one", "a b c a b c a b c", "x y x y x y x y", PROSE, PROSE, PROSE + "\nHome | News | Contact | About",
    "word " * 60, "same line.\nsame line.\n\n\nsame line.", "# * $ % & | < >", "\u00a0 \u2003 é\x0bß\x0c\r\nñ 日本語",
    " ".join(f"w{k % 37}" for k in range(5000)), "\n".join(["Menu > Shop > Cart"] * 40),
]


def counts(text: str | None) -> tuple[int, ...]:
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    often = Counter(windows)
    repeated = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(3)}
    lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(repeated)


def test_quality_counts_match_plain_python(spark):
    docs = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string").withColumn("kept", F.lit("clash"))
    rows = {r["doc_id"]: r for r in judge_documents(docs).collect()}
    for k, text in enumerate(TEXTS):
        found = tuple(rows[k][c] for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"))
        assert found == counts(text), k
        assert rows[k]["base_failed"] == (found[0] < 50 or 100 * found[4] > 50 * found[0])
    assert rows[6]["kept"] and rows[7]["kept"] and not rows[0]["kept"] and not rows[14]["kept"]
    assert rows[8]["clean_text"] == PROSE


def test_quality_of_an_empty_table(spark):
    assert judge_documents(spark.createDataFrame([], DOCS)).count() == 0


def plain_verdict(url: str | None) -> tuple[str, str, str | None]:
    host, path = "", ""
    if url and "://" in url:
        rest = url.split("://", 1)[1]
        host = re.split(r"[/?#]", rest)[0]
        path = re.split(r"[?#]", rest[len(host):])[0]
        host = re.sub("[A-Z]", lambda m: m[0].lower(), host)
    best = None
    for rule in (r for r in URL_RULES if r.site):
        site, _, start = rule.text.partition("/")
        if (host == site or host.endswith("." + site)) and path.startswith("/" + start) and (best is None or len(rule.text) > len(best.text)):
            best = rule
    return host, path, best and best.text


def test_site_rules_match_plain_python(spark):
    urls = [
        None, "", "no scheme", "http://", "http://COM/", "https://a.com/x?y#z", "http://example.com/en/1", "http://www.example.com/en/", "http://example.com/en",
        "http://m.example.com/en/?q", "http://a.net/es/", "http://a.net/es", "http://net/fr/x", "http://notexample.com/en/a", "http://xcom/", "http://a.com#/", "ftp://b.org//x://y/z",
        "http://a.com/\n/x", "http://ÄB.Net/fr/x", "http://a.com/x",
    ]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string").withColumn("rule", F.lit("clash"))
    for row in judge_urls(pages, URL_RULES).collect():
        assert (row["host"], row["path"], row["rule"]) == plain_verdict(urls[row["page_id"]]), urls[row["page_id"]]


def test_patterns_are_reached_through_their_tokens(spark):
    rules = [Rule("^casino^", "block"), Rule("*jackpot*", "block"), Rule("^casino^help^", "allow")]
    urls = ["http://a.org/casino/1", "http://a.org/casinos/1", "http://a.org/bigjackpots", "http://casino.org/help/", "http://a.org/casino/help/"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    verdicts = [r["verdict"] for r in judge_urls(pages, rules).orderBy("page_id").collect()]
    assert verdicts == ["block", "allow", "block", "block", "allow"]
    assert judge_urls(pages.limit(0), rules).count() == 0


def plain_spans(text: str) -> list[tuple[str, int, int]]:
    def luhn(s: str) -> bool:
        digits = [int(c) for c in re.sub("[^0-9]", "", s)][::-1]
        return 13 <= len(digits) <= 19 and sum(d if k % 2 == 0 else sum(divmod(2 * d, 10)) for k, d in enumerate(digits)) % 10 == 0

    rules = [
        ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda s: True),
        ("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda s: all(int(x) <= 255 for x in s.split("."))),
        ("card", r"[0-9]([\x20-]?[0-9])+", luhn),
        ("phone", r"\+[0-9][\x20().0-9-]+[0-9]", lambda s: 9 <= len(re.sub("[^0-9]", "", s)) <= 15),
    ]
    return [(kind, m.start(), m.end()) for kind, pattern, ok in rules for m in re.finditer(pattern, text) if ok(m[0])]


def test_base_spans_match_plain_python(spark):
    texts = [
        None, "", "a@b", "a@b.c", "x a.b+c@mail.example.com, d@e-f.org. g@@h.i j@k.l@m.n", "1.2.3.4 1.2.3.4.5 256.1.1.1 1.2.3 01.002.3.255 9.9.9.9.9.9.9.9",
        "card 4111 1111 1111 1111, 4111-1111-1111-1112 or 4111111111111111 5500005555555559", "4111 1111  1111 1111 1 2 3", "call +44 (20) 7946-0958 or +1 555.010.9999 +12 +1234567", "+49 30 123456 78 +49",
        "é日本 a@b.cd 1.1.1.1 é +123456789 \U0001f600 x@y.zz", "1" * 3000, "a" * 3000 + "@", "1-" * 2000, "++1 2 3 4 5 6 7 8 9", "a.@b.c..d", "12.34.56.78@x.yz",
    ]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumn("spans", F.lit(1))
    base = [k.name for k in KINDS[:4]]
    for row in find_personal_data(docs).collect():
        found = [(s["kind"], s["start"], s["end"]) for s in row["spans"] if s["kind"] in base]
        assert found == plain_spans(texts[row["doc_id"]] or ""), texts[row["doc_id"]]


def test_context_and_checksums_decide_the_other_kinds(spark):
    texts = ["account DE89 3704 0044 0532 0130 00 today", "account DE88 3704 0044 0532 0130 00 today", "tel 555-010-4477", "part 555-010-4477"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    kinds = [[s["kind"] for s in r["spans"]] for r in find_personal_data(docs).orderBy("doc_id").collect()]
    assert kinds == [["iban"], [], ["national_phone"], []]


@pytest.fixture(scope="module")
def spoken(spark):
    en = "the old man and the river were there when that other thing happened to the whole town "
    de = "der alte Mann und die Brücke waren schon dort als das andere Ding der ganzen Stadt geschah "
    rows = [(k, (en if k % 2 else de) * (1 + k % 5), "en" if k % 2 else "de") for k in range(60)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string")


def test_languages_are_told_apart(spark, spoken):
    known = learn_languages(spoken)
    texts = ["when the river was there", "die alte Stadt und das Ding", None, "", "123 !?", "x" * 5]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumn("score", F.lit("clash"))
    rows = identify_languages(docs, known).orderBy("doc_id").collect()
    assert [r["lang_pred"] for r in rows][:5] == ["en", "de", "und", "und", "und"]
    assert all(0 <= r["score"] <= 1 for r in rows)
    assert identify_languages(docs.limit(0), known).count() == 0
    nothing = learn_languages(spoken.limit(0))
    assert identify_languages(docs, nothing).count() == len(texts)


def test_any_number_of_languages_is_told_apart():
    # Made-up languages of random letters.
    source = np.random.default_rng(4)
    texts = ["".join(source.choice(list("abcdefghijklmnopqrstuvwxyz "), 3000)) for _ in range(150)]
    grams = {f"l{k:03}": np.unique(gram_hashes(np.frombuffer(t.encode(), np.uint8))) for k, t in enumerate(texts)}
    for n in (7, 64, 65, 150):
        known = build_filter(dict(list(grams.items())[:n]))
        found = identify_texts(pa.array([t[500:700] for t in texts[:n]]), known).field("lang_pred").to_pylist()
        assert found == list(grams)[:n]


def test_toxic_words_raise_the_score(spark):
    # Made-up texts: "grobian" stands for an insult.
    rows = [(k, f"day {k} we walked to the market and bought bread " * 3 + ("you grobian grobians " * 2 if k % 4 == 0 else "")) for k in range(200)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    labels = docs.select("doc_id", (F.col("doc_id") % 4 == 0).cast("int").alias("toxic"))
    model = learn_toxicity(docs, labels)
    probe = spark.createDataFrame([(1, "what a grobian you grobian"), (2, "we bought bread at the market"), (3, None), (4, "")], "doc_id long, text string")
    score = {r["doc_id"]: r["score"] for r in score_toxicity(probe, model).collect()}
    assert score[1] > 0.5 > max(score[2], score[3], score[4])
    assert score_toxicity(probe.limit(0), learn_toxicity(docs, labels.limit(0))).count() == 0
