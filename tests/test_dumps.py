import os
import re
from collections import Counter, defaultdict

from catalogkit.plans import dumps as J
from catalogkit.sources.tables import read_table
from tests.conftest import data_root
from tests.oracle import spark_rows

KNOWN = {"title", "group", "salesrank", "similar", "categories", "reviews"}


def _blocks(body):
    """Plain-Python block split, written independently of the Spark parser."""
    text = body.replace("\r\n", "\n")
    out, cur = [], []
    for line in text.split("\n"):
        if line.strip(" \t\x0b\f\r") == "":
            if cur:
                out.append("\n".join(cur))
            cur = []
        else:
            cur.append(line)
    if cur:
        out.append("\n".join(cur))
    return out


def _is_product(block):
    return any(re.match(r"(Id|ASIN):", line) for line in block.split("\n"))


def _asin(block):
    for line in block.split("\n"):
        m = re.match(r"[ \t]*ASIN:(.*)$", line)
        if m:
            v = m.group(1).strip(" \t")
            return v or None
    return None


def _files(spark, root):
    return read_table(spark, root, "dump_text").collect()


def test_file_check_by_hand(spark):
    root = data_root("sf0.01")
    want = Counter()
    for f in _files(spark, root):
        blocks = _blocks(f.body)
        m = re.search(r"Total items:[ \t]*(.*?)[ \t]*$", blocks[0], re.M) if blocks else None
        declared = int(m.group(1)) if m and re.fullmatch(r"[+-]?\d+", m.group(1)) else None
        n = sum(1 for b in blocks if _is_product(b))
        want[(f.file_id, f.file_name, declared, n, declared == n, "\r\n" in f.body)] += 1
    assert spark_rows(J.dump_file_check_job(spark, root)) == want


def test_duplicate_products_by_hand(spark):
    root = data_root("sf0.01")
    seen = defaultdict(list)
    for f in _files(spark, root):
        for b in _blocks(f.body):
            if _is_product(b) and _asin(b) is not None:
                norm = "\n".join(line.rstrip(" \t\x0b\f\r") for line in b.split("\n"))
                seen[_asin(b)].append((f.file_id, norm))
    want = Counter(
        (a, len(v), len({x[0] for x in v}), len({x[1] for x in v}))
        for a, v in seen.items()
        if len(v) >= 2
    )
    assert spark_rows(J.dump_duplicate_products_job(spark, root)) == want


def test_quarantine_by_hand(spark):
    root = data_root("sf0.01")
    import datetime as dt

    def real_date(text):
        m = re.fullmatch(r"(\d{4})-(\d{1,2})-(\d{1,2})", text)
        if not m:
            return False
        try:
            dt.date(int(m.group(1)), int(m.group(2)), int(m.group(3)))
            return True
        except ValueError:
            return False

    want = Counter()
    for f in _files(spark, root):
        for b in _blocks(f.body):
            if not _is_product(b):
                continue
            asin = _asin(b)
            lines = b.split("\n")
            found = Counter()
            if not any(re.match(r"[ \t]*Id:", line) for line in lines):
                found["missing_id"] += 1
            sim = None
            for line in lines:
                if "cutomer:" in line:
                    tokens = line.split()
                    if not (tokens and real_date(tokens[0])):
                        found["bad_date"] += 1
                    continue
                stripped = line.strip(" \t")
                if (
                    line[:1] in (" ", "\t")
                    and not stripped.startswith("|")
                    and stripped != "discontinued product"
                    and ":" in line
                    and line.split(":", 1)[0].strip() not in KNOWN
                ):
                    found["unknown_key"] += 1
                if re.fullmatch(r"[ \t]*(title|group|salesrank):[ \t]*", line):
                    found["empty_value"] += 1
                m = re.match(r"[ \t]*similar:(.*)$", line)
                if m and sim is None and m.group(1).strip(" \t"):
                    sim = m.group(1).split()
            if sim is not None and (not re.fullmatch(r"[+-]?\d+", sim[0]) or int(sim[0]) != len(sim) - 1):
                found["similar_count"] += 1
            for reason, n in found.items():
                want[(f.file_id, asin, reason)] += n
    want_rows = Counter((k[0], k[1], k[2], v) for k, v in want.items())
    assert spark_rows(J.dump_quarantine_job(spark, root)) == want_rows
