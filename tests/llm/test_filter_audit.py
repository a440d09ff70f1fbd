"""Filter interactions against running every order one filter after another, on made-up rows."""

from __future__ import annotations

import re
from collections import defaultdict
from itertools import permutations

from feedrank.llm.filter_audit import FILTERS, document_filter_audit, failed_filters, interactions, path_counts

COLUMNS = ["part", "filter_order", "step", "kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley"]


def by_running_them(docs, labels):
    """docs: (doc_id, text, source); labels: (doc_id, quality, toxic)."""
    ids, parts, good, toxic = defaultdict(list), defaultdict(list), set(), set()
    for doc_id, quality, bad in labels:
        good |= {doc_id} if quality == 1 and doc_id is not None else set()
        toxic |= {doc_id} if bad == 1 and doc_id is not None else set()
    for doc_id, text, _ in docs:
        ids[text or ""].append(doc_id)
    for doc_id, text, source in docs:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0d]+", text)
        copy = any(i is not None and (doc_id is None or i < doc_id) for i in ids[text])
        failures = (len(words) < 200, 100 * len(set(words)) < 50 * len(words), 100 * len(re.findall("[A-Z]", text)) > 2 * len(text), bool(re.search(r"[#$%&*|]", text)), copy)
        parts[source or ""].append((doc_id, {name for name, fails in zip(FILTERS, failures) if fails}))
    found = {}
    for part, members in parts.items():
        shapley, steps = defaultdict(int), {}
        for order in permutations(FILTERS):
            left = members
            for step, name in enumerate(order, start=1):
                gone, left = [d for d in left if name in d[1]], [d for d in left if name not in d[1]]
                shapley[name] += len(gone)
                steps["".join(order), step] = (len(left), len(gone), sum(name in d[1] for d in members) - len(gone), sum(d[1] == {name} for d in members),
                                               sum(d[0] in good for d in gone), sum(d[0] in toxic for d in gone))
        found |= {(part, order, step): (*values, shapley[order[step - 1]]) for (order, step), values in steps.items()}
    return found


def as_dict(audit):
    assert audit.columns == COLUMNS
    rows = audit.collect()
    found = {tuple(r[:3]): tuple(r[3:]) for r in rows}
    assert len(found) == len(rows)
    return found


def test_orders_through_the_lattice_are_counted():
    reaching, leaving = path_counts(3)
    assert reaching == [1, 1, 1, 2, 1, 2, 2, 6] and leaving == [6, 2, 2, 1, 2, 1, 1, 1]


def test_every_order_equals_running_it(spark):
    """Made-up texts: copies across sources, null and empty ones, long ones that pass, repeated rows and labels."""
    fine, again = " ".join(f"w{k}" for k in range(300)), "again " * 250
    texts = [fine, fine, fine + " $", fine + " ABCDEFGHIJKLMNOPQRSTUVWXYZABCDEFGHIJKLMNOPQRSTUVWXYZ", again, again, again + "#", "short", "short", "SHOUT *", "", None, "\t\n " * 9]
    docs = [(k, text, None if k % 4 == 3 else ("", "a", "b")[k % 3]) for k, text in enumerate(texts)]
    docs += [docs[1], docs[7], docs[7], (None, "short", "a"), (None, "nobody's", "a"), (None, "nobody's", "a")]
    labels = [(k, k % 2, (k // 2) % 2) for k in range(9)] + [(2, 1, 0), (4, None, None), (None, 1, 1)]
    frame = spark.createDataFrame([(*d, 1, 2) for d in docs], "doc_id long, text string, source string, part int, failed int").repartition(3)
    known = spark.createDataFrame(labels, "doc_id long, quality int, toxic int")
    assert as_dict(interactions(failed_filters(frame, known))) == by_running_them(docs, labels)
    assert as_dict(interactions(failed_filters(frame.limit(0), known))) == {}


def test_audit_of_a_folder(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "text", "source").collect()
    labels = spark.read.parquet(f"{sf001}/labels.parquet").select("doc_id", "quality", "toxic").collect()
    assert as_dict(document_filter_audit(spark, sf001)) == by_running_them(docs, labels)
