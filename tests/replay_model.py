"""A row-at-a-time replay of the loading rules, used only as a test oracle.

It reads the Parquet tables with pyarrow and applies every load in order with
plain dictionaries, one write at a time, the way a single-machine loader
would. The Spark plans compute the same states with aggregations; agreement
between the two is the evidence that the plans keep the rules.
"""

from __future__ import annotations

import json
import re
from collections import defaultdict
from decimal import ROUND_HALF_UP, Decimal, InvalidOperation

import pyarrow.parquet as pq

DOT = re.compile(r"^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$")
FEED = ["IDTURMADISC", "CODDISC", "DISCIPLINA", "CODTURMA", "SITUACAO", "CODPROVA", "PROVA", "ETAPA", "VALOR", "NOTA", "DTPROVA"]
WCOLS = ["peso_p1", "peso_p2", "peso_p3", "peso_p4", "peso_t1", "peso_t2", "peso_t3", "peso_t4"]


def rows(folder, name):
    return pq.read_table(f"{folder}/{name}.parquet").to_pylist()


def blank(s):
    return s is None or s.strip() == ""


def to_id(s):
    """(value, ok)"""
    if blank(s):
        return None, True
    if not DOT.match(s):
        return None, False
    try:
        d = Decimal(s.strip())
    except InvalidOperation:
        return None, False
    if d != d.to_integral_value():
        return None, False
    v = int(d)
    if not -(2**63) <= v < 2**63:
        return None, False
    return v, True


def to_dec(s, places, precision):
    if blank(s):
        return None, True
    if not DOT.match(s):
        return None, False
    d = Decimal(s.strip()).quantize(Decimal(1).scaleb(-places), rounding=ROUND_HALF_UP)
    if abs(d) >= Decimal(10) ** (precision - places):
        return None, False
    return d, True


def text(v):
    return v if v is None or isinstance(v, str) else str(v)


def parse(body):
    try:
        return True, json.loads(body, parse_float=str, parse_int=str)
    except (ValueError, TypeError):
        return False, None


def items_of(doc):
    if not isinstance(doc, dict):
        return []
    data = doc.get("data")
    if not isinstance(data, list):
        return []
    return [it if isinstance(it, dict) else {} for it in data]


class Table:
    """Rows by complete key (a list, to keep stored repeats) plus rows with a NULL key part."""

    def __init__(self, key):
        self.key = key
        self.by_key = defaultdict(list)
        self.loose = []

    def put(self, row, replace=True):
        k = tuple(row[c] for c in self.key)
        if any(x is None for x in k):
            self.loose.append(row)
        elif replace:
            self.by_key[k] = [row]
        else:
            self.by_key[k].append(row)

    def all(self):
        out = [r for rs in self.by_key.values() for r in rs]
        return out + list(self.loose)

    def copy(self):
        t = Table(self.key)
        t.by_key = defaultdict(list, {k: list(v) for k, v in self.by_key.items()})
        t.loose = list(self.loose)
        return t


def assessment_from_item(sid, it):
    oid, ok1 = to_id(text(it.get("IDTURMADISC")))
    aid, ok2 = to_id(text(it.get("CODPROVA")))
    mx, ok3 = to_dec(text(it.get("VALOR")), 4, 9)
    g, ok4 = to_dec(text(it.get("NOTA")), 4, 9)
    row = dict(student_id=sid, offering_id=oid, assessment_id=aid, course_name=text(it.get("DISCIPLINA")),
               slot=text(it.get("PROVA")), stage=text(it.get("ETAPA")), max_grade=mx, grade=g,
               assessed_on=text(it.get("DTPROVA")))
    return row, ok1 and ok2 and ok3 and ok4


def offering_from_item(sid, it):
    oid, _ = to_id(text(it.get("IDTURMADISC")))
    return dict(student_id=sid, offering_id=oid, course_code=text(it.get("CODDISC")), course_name=text(it.get("DISCIPLINA")),
                section_code=text(it.get("CODTURMA")), enrollment_status=text(it.get("SITUACAO")))


def assessment_from_line(line):
    oid, ok1 = to_id(line["id_turma_disc"])
    aid, ok2 = to_id(line["cod_prova"])
    mx, ok3 = to_dec(line["valor_maximo"], 4, 9)
    g, ok4 = to_dec(line["nota_obtida"], 4, 9)
    row = dict(student_id=line["student_id"], offering_id=oid, assessment_id=aid, course_name=line["disciplina"],
               slot=line["prova"], stage=line["etapa"], max_grade=mx, grade=g, assessed_on=line["data_prova"])
    return row, ok1 and ok2 and ok3 and ok4


def weights_of_version(lines):
    out = []
    for ln in sorted(lines, key=lambda r: r["line_no"]):
        vals = [to_dec(ln[c], 6, 9) for c in WCOLS]
        if all(ok for _, ok in vals):
            out.append(dict(course_code=ln["cod_disc"], **{f"w_{c[5:]}": v for c, (v, _) in zip(WCOLS, vals)}))
    return out


class Replay:
    """States after each load, starting from the stored tables."""

    def __init__(self, folder, empty=False):
        self.offerings = Table(("student_id", "offering_id"))
        self.assessments = Table(("student_id", "offering_id", "slot"))
        self.weights = []
        if not empty:
            for r in rows(folder, "offerings"):
                self.offerings.put(r, replace=False)
            for r in rows(folder, "assessments"):
                self.assessments.put(r, replace=False)
            self.weights = [dict(r) for r in rows(folder, "weights")]
        self.docs = defaultdict(list)
        for d in rows(folder, "feed_documents"):
            self.docs[d["load_id"]].append(d)
        self.lines = defaultdict(list)
        for ln in rows(folder, "override_lines"):
            self.lines[ln["load_id"]].append(ln)
        self.wlines = defaultdict(list)
        for ln in rows(folder, "weight_lines"):
            self.wlines[ln["load_id"]].append(ln)
        self.loads = sorted(set(self.docs) | set(self.lines) | set(self.wlines))
        self.writes = []  # (load, kind, key, grade, origin)

    def apply(self, load):
        with_doc = set()
        for d in sorted(self.docs.get(load, []), key=lambda r: (r["received_at"], r["doc_id"])):
            ok, doc = parse(d["body"])
            if not ok:
                continue
            with_doc.add(d["student_id"])
            for pos, it in enumerate(items_of(doc)):
                self.offerings.put(offering_from_item(d["student_id"], it))
                row, good = assessment_from_item(d["student_id"], it)
                if good:
                    self.assessments.put(row)
                    self.writes.append((load, "feed", (row["student_id"], row["offering_id"], row["slot"]), row["grade"], (d["doc_id"], pos)))
        for ln in sorted(self.lines.get(load, []), key=lambda r: (r["student_id"], r["line_no"])):
            if ln["student_id"] not in with_doc:
                continue
            row, good = assessment_from_line(ln)
            if good:
                self.assessments.put(row)
                self.writes.append((load, "override", (row["student_id"], row["offering_id"], row["slot"]), row["grade"], (ln["student_id"], ln["load_id"], ln["line_no"])))
        if load in self.wlines:
            self.weights = weights_of_version(self.wlines[load])

    def run(self, upto=None, each=None):
        for load in self.loads:
            if upto is not None and load > upto:
                break
            self.apply(load)
            if each is not None:
                each(load, self)
        return self


def summary_rows(offerings, assessments, weights, pass_mark=Decimal("6")):
    """Performance summary rows (student, code, name, pass_mark, score, status) from plain rows."""
    slots = ["P1", "P2", "P3", "P4", "SUB1", "SUB2", "T1", "T2", "T3", "T4"]
    grades = defaultdict(dict)
    for a in assessments:
        if a["offering_id"] is None or a["grade"] is None or a["slot"] not in slots:
            continue
        k = (a["student_id"], a["offering_id"])
        cur = grades[k].get(a["slot"])
        grades[k][a["slot"]] = a["grade"] if cur is None else max(cur, a["grade"])
    groups = {}
    for o in offerings:
        if o["course_code"] is None:
            continue
        g = groups.setdefault((o["student_id"], o["course_code"], o["course_name"]), {})
        for s, v in grades.get((o["student_id"], o["offering_id"]), {}).items():
            g[s] = v if s not in g else max(g[s], v)
    wmap = defaultdict(list)
    for w in weights:
        wmap[w["course_code"]].append(w)
    out = []
    zero = Decimal(0)
    for (sid, code, name), g in groups.items():
        f = {s: g.get(s) for s in slots}
        final = {
            "p1": max(f["P1"] or zero, f["SUB1"] or zero), "p2": max(f["P2"] or zero, f["SUB1"] or zero),
            "p3": max(f["P3"] or zero, f["SUB2"] or zero), "p4": max(f["P4"] or zero, f["SUB2"] or zero),
            "t1": f["T1"] or zero, "t2": f["T2"] or zero, "t3": f["T3"] or zero, "t4": f["T4"] or zero,
        }
        for w in wmap.get(code) or [None]:
            raw = sum((final[c] * ((w or {}).get("w_" + c) or zero) for c in final), zero)
            score = raw.quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
            if score >= pass_mark:
                status = "Aprovado"
            else:
                gap = (pass_mark - raw).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
                status = f"Faltam {float(gap)!r} pts"
            out.append((sid, code, name, float(pass_mark), float(score), status))
    return out


def best_grade(rows):
    """The grade a key holds when stored rows repeat it: the largest, NULL lowest."""
    grades = [r["grade"] for r in rows if r["grade"] is not None]
    return max(grades) if grades else None


def min_scores(summary):
    """(student, code, name) -> smallest score among repeated weights rows."""
    out = {}
    for sid, code, name, _pm, score, _st in summary:
        k = (sid, code, name)
        out[k] = score if k not in out else min(out[k], score)
    return out
