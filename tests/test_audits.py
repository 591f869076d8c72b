"""Feed and weights audits against plain-Python computations over the tables."""

from __future__ import annotations

import collections
from decimal import Decimal

import pytest

from boletim import jobs
from tests.helpers import assert_same_rows
from tests.replay_model import WCOLS, items_of, parse, rows, text, to_dec, to_id

KNOWN = {"P1", "P2", "P3", "P4", "SUB1", "SUB2", "T1", "T2", "T3", "T4"}


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_root):
    return str(data_root / request.param)


def _items(folder):
    out = []
    for d in rows(folder, "feed_documents"):
        ok, doc = parse(d["body"])
        if ok:
            for pos, it in enumerate(items_of(doc)):
                out.append((d, pos, it))
    return out


def _failed(it):
    fails = []
    for name, fn in (("codprova", lambda v: to_id(v)), ("idturmadisc", lambda v: to_id(v)), ("nota", lambda v: to_dec(v, 4, 9)), ("valor", lambda v: to_dec(v, 4, 9))):
        if not fn(text(it.get(name.upper())))[1]:
            fails.append(name)
    return sorted(fails)


def test_feed_load_audit(spark, folder):
    per = collections.defaultdict(lambda: [0, 0, 0, 0, set(), 0])
    for d in rows(folder, "feed_documents"):
        p = per[d["load_id"]]
        p[0] += 1
        p[4].add(d["student_id"])
        ok, doc = parse(d["body"])
        if not ok:
            p[1] += 1
            continue
        its = items_of(doc)
        p[2] += len(its)
        p[3] += sum(1 for it in its if _failed(it))
        p[5] += 0 if its else 1
    expected = [(k, v[0], v[1], v[2], v[3], len(v[4]), v[5]) for k, v in per.items()]
    assert_same_rows(jobs.feed_load_audit(spark, folder).collect(), expected)


def test_slot_label_audit(spark, folder):
    per = collections.defaultdict(lambda: [0, set()])
    for d, _pos, it in _items(folder):
        slot = text(it.get("PROVA"))
        if slot not in KNOWN:
            per[(d["load_id"], slot)][0] += 1
            per[(d["load_id"], slot)][1].add(d["student_id"])
    expected = [(k[0], k[1], v[0], len(v[1])) for k, v in per.items()]
    assert_same_rows(jobs.slot_label_audit(spark, folder).collect(), expected)


def test_malformed_value_audit(spark, folder):
    per = collections.defaultdict(list)
    for d, _pos, it in _items(folder):
        for name in _failed(it):
            per[(d["load_id"], name)].append(text(it.get(name.upper())))
    expected = [(k[0], k[1], len(v), len(set(v)), min(v, key=lambda s: s.encode("utf-8"))) for k, v in per.items()]
    assert_same_rows(jobs.malformed_value_audit(spark, folder).collect(), expected)


def test_within_load_conflicts(spark, folder):
    groups = collections.defaultdict(list)
    for d, pos, it in _items(folder):
        if _failed(it):
            continue
        oid, _ = to_id(text(it.get("IDTURMADISC")))
        slot = text(it.get("PROVA"))
        if oid is None or slot is None:
            continue
        g, _ = to_dec(text(it.get("NOTA")), 4, 9)
        groups[(d["load_id"], d["student_id"], oid, slot)].append(((d["received_at"], d["doc_id"], pos), g))
    expected = []
    for k, writes in groups.items():
        grades = {g for _o, g in writes}
        if len(grades) > 1:
            expected.append((*k, len(writes), len(grades), max(writes, key=lambda w: w[0])[1]))
    assert_same_rows(jobs.within_load_conflicts(spark, folder).collect(), expected)


def _accepted_versions(folder):
    versions = collections.defaultdict(list)
    for ln in rows(folder, "weight_lines"):
        versions[ln["load_id"]].append(ln)
    out = {}
    for v, lines in versions.items():
        acc = []
        for ln in sorted(lines, key=lambda r: r["line_no"]):
            vals = [to_dec(ln[c], 6, 9) for c in WCOLS]
            if all(ok for _, ok in vals):
                acc.append((ln["cod_disc"], tuple(x for x, _ in vals)))
        out[v] = acc
    return out


def test_weights_history(spark, folder):
    versions = _accepted_versions(folder)
    order = sorted(versions)
    expected = []
    codes = {c for acc in versions.values() for c, _ in acc if c is not None}
    for code in codes:
        values = []
        for v in order:
            first = next((w for c, w in versions[v] if c == code), None)
            values.append(first)
        i = 0
        while i < len(order):
            if values[i] is None:
                i += 1
                continue
            j = i
            while j + 1 < len(order) and values[j + 1] == values[i]:
                j += 1
            expected.append((code, order[i], order[j + 1] if j + 1 < len(order) else None, *values[i]))
            i = j + 1
    assert_same_rows(jobs.weights_history(spark, folder).collect(), expected)


def test_weights_sanity(spark, folder):
    expected = []
    lines = rows(folder, "weight_lines")
    codes = collections.Counter((ln["load_id"], ln["cod_disc"]) for ln in lines)
    for ln in lines:
        vals = [to_dec(ln[c], 6, 9) for c in WCOLS]
        unparsed = not all(ok for _, ok in vals)
        nums = [v or Decimal(0) for v, _ in vals]
        total = None if unparsed else sum(nums, Decimal(0))
        issues = set()
        if unparsed:
            issues.add("unparsed")
        elif total != 1:
            issues.add("sum_not_one")
        if any(v is not None and v > 1 for v, _ in vals):
            issues.add("above_one")
        if any(v is not None and v < 0 for v, _ in vals):
            issues.add("negative")
        code = ln["cod_disc"]
        if code is not None and codes[(ln["load_id"], code)] > 1:
            issues.add("duplicate_code")
        if code is not None and (code != code.strip() or code != code.upper()):
            issues.add("code_not_clean")
        if issues:
            expected.append((ln["load_id"], ln["line_no"], code, total, sorted(issues)))
    assert_same_rows(jobs.weights_sanity(spark, folder).collect(), expected)


def test_effective_weights_per_load(spark, folder):
    versions = _accepted_versions(folder)
    base = {r["course_code"] for r in rows(folder, "weights") if r["course_code"] is not None}
    first = min({d["load_id"] for d in rows(folder, "feed_documents")} | set(versions) | {ln["load_id"] for ln in rows(folder, "override_lines")})
    base_load = first - 1
    expected = set()
    for load in {d["load_id"] for d in rows(folder, "feed_documents")}:
        v = max((x for x in versions if x <= load), default=base_load)
        codes = base if v == base_load else {c for c, _ in versions[v] if c is not None}
        for c in codes:
            expected.add((load, c, v))
    assert_same_rows(jobs.effective_weights_per_load(spark, folder).collect(), list(expected))
