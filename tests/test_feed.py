"""Feed loading agrees with a brute-force line-by-line parser."""

from __future__ import annotations

import datetime as dt
import re

import duckdb
import pytest

from terrace.jobs import feed as jobs


def _split(text: str) -> list[str]:
    fields, cur, inside = [], [], False
    for ch in text:
        if ch == '"':
            inside = not inside
            cur.append(ch)
        elif ch == "," and not inside:
            fields.append("".join(cur))
            cur = []
        else:
            cur.append(ch)
    fields.append("".join(cur))
    out = []
    for f in fields:
        if len(f) >= 2 and f.startswith('"') and f.endswith('"'):
            f = f[1:-1].replace('""', '"')
        out.append(f)
    return out


def _real_date(text: str) -> bool:
    if not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", text):
        return False
    try:
        dt.date(int(text[:4]), int(text[5:7]), int(text[8:10]))
        return True
    except ValueError:
        return False


def judge(line: str):
    text = line[1:] if line.startswith("﻿") else line
    text = re.sub(r"^\s+|\s+$", "", text)
    if text == "":
        return "skipped", None, None
    fields = _split(text)
    if fields[0] == "transaction_id":
        return "skipped", None, None
    if len(fields) != 16:
        return "bad", "field_count", fields
    if not re.fullmatch(r"[0-9]+", fields[1]):
        return "bad", "bad_price", fields
    if not _real_date(fields[2][:10]):
        return "bad", "bad_date", fields
    return "good", None, fields


def _lines(data_dir):
    return duckdb.execute(
        f"SELECT line_id, file_name, line_no, line FROM read_parquet('{data_dir}/ppd_feed_lines.parquet')"
    ).fetchall()


@pytest.mark.parametrize("which", ["tiny_dir", "odd_dir"])
def test_ingest_and_quarantine_match_brute_force(spark, request, which):
    data_dir = request.getfixturevalue(which)
    good, bad = [], []
    for line_id, file_name, line_no, line in _lines(data_dir):
        kind, reason, fields = judge(line)
        if kind == "good":
            good.append((line_id, file_name, line_no, fields[0], int(fields[1]), *fields[2:]))
        elif kind == "bad":
            bad.append((line_id, file_name, line_no, line, reason))
    got_good = sorted(tuple(r) for r in jobs.ingest_feed_files(spark, data_dir).collect())
    got_bad = sorted(tuple(r) for r in jobs.feed_quarantine(spark, data_dir).collect())
    assert got_good == sorted(good)
    assert got_bad == sorted(bad)


@pytest.mark.parametrize("which", ["tiny_dir", "odd_dir"])
def test_file_summary_adds_up(spark, request, which):
    data_dir = request.getfixturevalue(which)
    expected = {}
    seen = {}
    for line_id, file_name, line_no, line in sorted(_lines(data_dir), key=lambda r: (r[1], r[2])):
        kind, reason, _ = judge(line)
        e = expected.setdefault(file_name, dict(lines=0, loaded=0, skipped=0, field_count=0, bad_price=0, bad_date=0, repeated_lines=0))
        e["lines"] += 1
        if kind == "good":
            e["loaded"] += 1
            text = re.sub(r"^\s+|\s+$", "", line[1:] if line.startswith("﻿") else line)
            if text in seen.setdefault(file_name, set()):
                e["repeated_lines"] += 1
            seen[file_name].add(text)
        elif kind == "skipped":
            e["skipped"] += 1
        else:
            e[reason] += 1
    got = {r.file_name: r.asDict() for r in jobs.feed_file_summary(spark, data_dir).collect()}
    assert set(got) == set(expected)
    for name, e in expected.items():
        g = {k: v for k, v in got[name].items() if k != "file_name"}
        assert g == e, name
