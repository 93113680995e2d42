"""The filter audit against applying the filters in every order.

All texts and labels here are made up for the test.
"""

from __future__ import annotations

import random
import re
from collections import Counter
from fractions import Fraction
from itertools import permutations
from math import factorial

import pytest

from placetally.llm import filter_audit

DOCS, LABELS = "doc_id long, lang string, text string, part string", "doc_id long, quality int, toxic int, good string"


def failed(row, first) -> str:
    doc_id, _, text, _ = row
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    checks = (
        len(words) < 200, 100 * len(set(words)) < 50 * len(words), 100 * len(re.findall("[A-Z]", text)) > 3 * len(text),
        re.search(r"[#$%&*|]", text), doc_id > first[text],
    )
    return "".join(name for name, fails in zip("ABCDE", checks, strict=True) if fails)


def made_up_rows():
    rng = random.Random(1)
    texts = [None, "", " \x0b  ", "a#b", "x " * 400]
    for _ in range(60):
        alphabet = rng.choice(["ab", "abcdefgh", "abcdeFG", "abcd|"])
        text = rng.choice([" ", "\n\t"]).join("".join(rng.choices(alphabet, k=4)) for _ in range(rng.choice([20, 199, 200, 201])))
        texts += [text] * rng.choice([1, 1, 3])
    ids = rng.sample(range(1000), len(texts))
    docs = [(i, rng.choice([None, "", "en", "fr"]), text, "clash") for i, text in zip(ids, texts, strict=True)]
    labels = [(i, rng.choice([0, 1, None]), rng.choice([0, 1, None]), "clash") for i in ids[::2]]
    return docs, [*labels, (None, 1, 1, "clash"), labels[0]]


def test_audit_equals_filtering_in_every_order(spark):
    docs, labels = made_up_rows()
    first: dict[str, int] = {}
    for doc_id, _, text, _ in docs:
        first[text or ""] = min(doc_id, first.get(text or "", doc_id))
    good, toxic = ({row[0] for row in labels if row[k] == 1} for k in (1, 2))
    expected, shares = {}, Counter()
    for part in ("", "en", "fr"):
        rows = [(row[0], failed(row, first)) for row in docs if (row[1] or "") == part]
        for order in permutations("ABCDE"):
            left = rows
            for step, name in enumerate(order, 1):
                gone = [row for row in left if name in row[1]]
                left = [row for row in left if name not in row[1]]
                shares[part, name] += len(gone)
                expected[part, "".join(order), step] = (
                    len(left), len(gone), sum(name in f for _, f in rows) - len(gone), sum(f == name for _, f in rows),
                    sum(i in good for i, _ in gone), sum(i in toxic for i, _ in gone),
                )
    found = filter_audit.audit(filter_audit.failures(spark.createDataFrame(docs, DOCS), spark.createDataFrame(labels, LABELS))).collect()
    assert {tuple(row[:3]): tuple(row[3:9]) for row in found} == expected
    assert all(row["shapley"] == shares[row["part"], row["filter_order"][row["step"] - 1]] for row in found)


@pytest.mark.parametrize("filters", [2, 3, 5])
def test_fitted_shares_are_shapley_values(filters):
    for i, weights in enumerate(filter_audit.shapley_equations(filters)):
        for coalition in range(1, 2**filters):
            size = coalition.bit_count()
            inside = coalition >> i & 1
            ways = factorial(size - inside) * factorial(filters - size - 1 + inside)
            assert weights[coalition] == Fraction(ways if inside else -ways, factorial(filters))


def test_empty_table_has_no_parts(spark):
    assert filter_audit.audit(filter_audit.failures(spark.createDataFrame([], DOCS), spark.createDataFrame([], LABELS))).count() == 0


def test_rows_without_an_id_are_copies(spark):
    docs = [(None, "en", "same", ""), (7, "en", "same", ""), (None, "en", "same", "")]
    rows = filter_audit.failures(spark.createDataFrame(docs, DOCS), spark.createDataFrame([], LABELS)).filter("rows > 0").collect()
    assert {(row["failed"] >> 4 & 1, row["rows"]) for row in rows} == {(0, 1), (1, 2)}
