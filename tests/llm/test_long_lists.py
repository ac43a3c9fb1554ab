"""Texts that hold very many numbers or credentials; all of them are made up for these tests."""

import hashlib
import re

from starforge.llm import decontamination, secret_scan


def test_number_lists_match_equal_lists_only(spark):
    primes = [n for n in range(2, 300) if all(n % d for d in range(2, n))][:60]
    listed = " ".join(map(str, primes))
    question = "Which number comes next after {}, {}, {}, {} and {} in this list?"
    benchmark = spark.createDataFrame(
        [(i, " ".join(str(p * i) for p in primes)) for i in range(1, 6)] + [(9, question.format(2, 4, 6, 8, 10))],
        "item_id long, text string")
    documents = spark.createDataFrame([
        (1, " ".join(map(str, range(100_000)))),
        (2, f"They read: {listed}. Then they stopped."),
        (3, question.format(5, 10, 15, 20, 25)),
    ], "doc_id long, text string")
    found = {(r.doc_id, r.item_id): (r.share, r.changed) for r in decontamination.find_leaks(documents, benchmark).collect()}
    assert found == {(2, 1): (1.0, False), (3, 9): (1.0, True)}


def test_many_credentials_in_one_text(spark):
    values = [hashlib.md5(str(i).encode()).hexdigest() for i in range(100_000)]
    text = "é ".join(values)
    row = secret_scan.scan_secrets(spark.createDataFrame([(1, text, "a")], "doc_id long, text string, source string")).first()
    assert [(s.start, s.end) for s in row.secrets] == [m.span() for m in re.finditer("[0-9a-f]{16,}", text)]
