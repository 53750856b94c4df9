"""Requests to correct faulty lines, against a plain loop over all pairs of lines."""

import random
from datetime import timedelta

from helpers import T0, lines_table
from landfall.operators.corrections import open_faults
from landfall.operators.ingest import classify
from landfall.sinks.line_files import write_line_files
from landfall.sources.landings import both_feeds

# Made-up lines of each feed, by what a reader finds wrong with them.
CUSTOMERS = {"{i},Ann,Oslo": None, "{i},Ann": "too_few_fields", "x{i},Ann,Oslo": "bad_value", "": "skip", "id,name,city": "skip"}
ORDERS = {
    "{i},7,12.50": None, "{i},7,1,000.50": "cut_amount", "{i},7,1,note": None, "{i},7,1,.": None, '{i},7,1,"2"': "cut_amount",
    "{i},7,abc": "bad_value", "{i},7": "too_few_fields", ",7,5": "bad_value", "é{i}": "too_few_fields",
}


def test_requests_equal_a_plain_search(spark, tmp_path):
    rng = random.Random(4)
    plain, rows = [], {"customer": [], "order": []}
    for kind, shapes in (("customer", CUSTOMERS), ("order", ORDERS)):
        for f in range(12):
            path, landed = f"/in/{kind}s/{rng.choice('ab')}/{f}.csv", T0 + timedelta(hours=rng.randrange(6))
            for n in range(1, 9):
                shape, i = rng.choice(list(shapes)), rng.randrange(25)
                text = shape.format(i=i)
                rows[kind].append((path, n, text, landed))
                if shapes[shape] != "skip":
                    plain.append((kind, (landed, path, n), text, shapes[shape], i if shape.startswith("{i}") else None))
    want = sorted(
        (kind, at[1], at[2], text, reason, i) for kind, at, text, reason, i in plain
        if reason and not any(k == kind and a > at and r is None and j == i is not None for k, a, _, r, j in plain))
    found = open_faults(classify(both_feeds(lines_table(spark, rows["customer"]), lines_table(spark, rows["order"]))))
    got = sorted(map(tuple, found.collect()), key=lambda r: r[:3])
    assert got == want and len({r[4] for r in got}) == 3

    for _ in range(2):  # written again, the files are the same
        write_line_files(found, str(tmp_path))
    files = {f"/{p.relative_to(tmp_path)}": p.read_text() for p in tmp_path.rglob("*") if p.is_file() and not p.name.endswith(".crc")}
    assert files == {path: "".join(r[3] + "\n" for r in want if r[1] == path) for path in {r[1] for r in want}}
