"""Sales linked to homes against a plain union of all pairs, and on planted misspellings."""

from __future__ import annotations

import re
from collections import defaultdict

import pytest
from terrace.operators.components import connected_groups
from terrace.operators.homes import home_links, link_homes, with_places
from terrace.sources.merge import Staging

from test_worked_cases import raw


def distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def plain_homes(rows):
    """Homes by comparing all sales that share a house number."""
    def text(v):
        return re.sub(r"[\W_]+", " ", (v or "").upper()).strip()

    sales = []
    for r in rows:
        code = re.sub(r"\s", "", r["postcode"] or "").upper()
        sales.append((r["transaction_id"], code if len(code) >= 5 else None, *[text(r[c]) for c in ("paon", "saon", "street", "town", "district")]))
    codes, up = defaultdict(set), list(range(len(sales)))
    for s in sales:
        codes[s[2:]] |= {s[1]} - {None}

    def top(k):
        while up[k] != k:
            up[k] = up[up[k]]
            k = up[k]
        return k

    first, near = {}, defaultdict(list)
    for k, s in enumerate(sales):
        up[top(k)] = top(first.setdefault(s[0], k))
        if s[2] and s[4]:
            near[s[2:4]].append(k)
    for members in near.values():
        for i, a in enumerate(members):
            for b in members[:i]:
                one, other = sales[a], sales[b]
                same_door = one[1] and one[1] == other[1] and distance(one[4], other[4]) <= 2
                if same_door or (one[2:] == other[2:] and len(codes[one[2:]]) <= 1):
                    up[top(a)] = top(b)
    homes = defaultdict(list)
    for k, s in enumerate(sales):
        homes[top(k)].append(s)
    out = []
    for k, r in enumerate(rows):
        home = homes[top(k)]
        found = {s[1] for s in home} - {None}
        out.append((r["transaction_id"], r["postcode"], min(s[0] for s in home), len({s[0] for s in home}), found.pop() if len(found) == 1 else None))
    return sorted(out, key=repr)


def test_planted_misspellings_are_linked(spark):
    # Made-up sales: the first four are one home, the next two lack what links them.
    rows = [{"street": "ASH ROAD"}, {"street": "Ash  Raod"}, {"street": "ASH-ROAD", "postcode": None}, {"street": "ASH RD", "postcode": "ab12cd", "transaction_id": "id0"},
            {"paon": "", "street": "ASH ROAD"}, {"paon": "2"}, {"paon": "2", "postcode": "XY9 8ZZ"}, {"paon": "2", "postcode": "AB"}]
    found = link_homes(raw(spark, rows)).collect()
    assert sorted((r["transaction_id"], r["home_id"], r["home_sales"], r["home_postcode"]) for r in found) == [
        ("id0", "id0", 3, "AB12CD"), ("id0", "id0", 3, "AB12CD"), ("id1", "id0", 3, "AB12CD"), ("id2", "id0", 3, "AB12CD"),
        ("id4", "id4", 1, "AB12CD"), ("id5", "id5", 1, "AB12CD"), ("id6", "id6", 1, "XY98ZZ"), ("id7", "id7", 1, None)]


def test_groups_of_chains_and_stars(spark):
    links = [(k, k + 1) for k in range(40)] + [(100, k) for k in range(101, 150)] + [(7, 3), (200, 200)]
    staging = Staging(spark)
    found = {r["node"]: r["group"] for r in connected_groups(spark.createDataFrame(links, "a long, b long"), staging).collect()}
    none = connected_groups(spark.createDataFrame([], "a long, b long"), staging).count()
    staging.remove()
    assert found == {**{k: 0 for k in range(1, 41)}, **{k: 100 for k in range(101, 150)}} and none == 0


def test_sales_of_one_place_need_no_links(spark):
    # Made-up sales: many of one door, one on a street spelled differently, and one id at two doors.
    rows = [(f"t{k}", "1", "", "ASH ROAD", "T", "D", "AB12CD") for k in range(20)]
    rows += [("t20", "1", "", "ASH ROD", "T", "D", "AB12CD"), ("t0", "2", "", "ASH ROAD", "T", "D", "AB12CD")]
    sales = spark.createDataFrame(rows, "transaction_id string, paon string, saon string, street string, town string, district string, key string")
    assert home_links(with_places(sales), 2).count() == 2
