"""Intended names and repeated people against comparisons of all pairs; people and addresses are made up."""

import datetime as dt
import random
import re
from collections import Counter

from helpers import departments_df, jobs_df

from hirebook.operators.names import suggest_intended_names
from hirebook.operators.people import people_with_several_ids

STAFF = "employee_id bigint, full_name string, birth_date timestamp, email string, department string, job string"


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row, last = [i], row
        for j, y in enumerate(b, 1):
            row.append(min(last[j] + 1, row[-1] + 1, last[j - 1] + (x != y)))
    return row[-1]


def plain(text):
    return re.sub(r"\s+", " ", (text or "").lower()).strip()


def test_intended_names(spark):
    names = ["Sales", "Salés", "Sale", "R&D  Lab", "Internal Audit", "internal audit", None, "日本", "X"]
    titles = ["Engineer I", "Engineer II", "Clerk"]
    rng = random.Random(12)
    entered = ["Sales", "sales", " SALES\t", "Sals", "Saaless", "R&D Lab", "Audit Internal", "internl audt", "", "  ", None, "本", "", "y", "Sales" * 60]
    for _ in range(60):
        text = list(rng.choice([n for n in names if n]))
        for _ in range(rng.randint(0, 3)):
            text.insert(rng.randint(0, len(text)), rng.choice("aé "))
            text.pop(rng.randrange(len(text)))
        entered.append("".join(text))
    rows = [(i, None, None, None, e, rng.choice(["Enginer I", "engineer ii", "Clerk", "Boss"])) for i, e in enumerate(entered)]
    want = {}
    for kind, known, column in (("department", names, 4), ("job", titles, 5)):
        for text, n in Counter(r[column] for r in rows).items():
            if text is None or not text.strip() or text in known:
                continue
            near = {k: edits(plain(text), plain(k)) for k in known if k is not None}
            d = min(near.values())
            want[kind, text] = (n, d, sorted(k for k in near if near[k] == d)) if d <= 2 else (n, None, [])
    got = suggest_intended_names(spark.createDataFrame(rows, STAFF), departments_df(spark, list(enumerate(names))), jobs_df(spark, list(enumerate(titles))))
    assert {(r.kind, r.entered): (r.rows, r.distance, r.suggestions) for r in got.collect()} == want


def test_people(spark):
    rng = random.Random(13)
    days = [None, dt.datetime(1900, 1, 1), dt.datetime(1900, 1, 1), dt.datetime(1980, 5, 1)]
    rows = [(None, "Ana", days[1], "a@example.invalid", None, None), (900, "", days[1], " ", None, None), (901, " ", days[1], "", None, None)]
    for i in range(250):
        name = "".join(rng.choice("abÉ ") for _ in range(rng.randint(1, 6)))
        rows.append((i, rng.choice([name, name.upper(), f" {name}", None]), rng.choice(days), rng.choice([None, None, None, f"M{rng.randint(0, 200)}@example.invalid", f"m{i}@example.invalid "]), None, None))
    group = {r[0]: r[0] for r in rows if r[0] is not None}

    def root(x):
        return x if group[x] == x else root(group[x])

    known = [r for r in rows if r[0] is not None]
    for a in known:
        for b in known:
            mail = plain(a[3]) and plain(a[3]) == plain(b[3])
            named = plain(a[1]) and plain(b[1]) and a[2] and a[2] == b[2] and edits(plain(a[1]), plain(b[1])) <= 1
            if a[0] < b[0] and (mail or named) and root(a[0]) != root(b[0]):
                group[max(root(a[0]), root(b[0]))] = min(root(a[0]), root(b[0]))
    sizes = Counter(map(root, group))
    want = sorted((i, root(i), sizes[root(i)]) for i in group if sizes[root(i)] > 1)
    assert sorted(map(tuple, people_with_several_ids(spark.createDataFrame(rows, STAFF)).collect())) == want
    assert people_with_several_ids(spark.createDataFrame([], STAFF)).count() == 0
