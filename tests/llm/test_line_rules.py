"""Line rules on made-up web text, and the measures of a text against plain Python."""

import random
import re
from collections import Counter

from starforge.llm import line_quality

GOOD = "The river rose by two metres in one night, and the bridge was closed until noon."


def test_lines_that_go_and_lines_that_stay(spark):
    menu = ["Home", "About us", "Opening hours", "Contact", "Jobs"]
    bad = ["Our ten best walks ...", "Next page »", " ".join(f"keyword{i}" for i in range(30))]
    heading = ["A short heading", "by A Writer", GOOD, "Roses are red", "Violets are blue", "", "He waited..., then left."]
    text = "\n".join([*menu, GOOD, *heading, *bad, GOOD])
    row = line_quality.line_quality(spark.createDataFrame([(1, text)], "doc_id long, text string")).first()
    assert row.cleaned_text.split("\n") == [GOOD, *heading, GOOD]


def measures(text: str) -> tuple:
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
    times = Counter(windows)
    covered = {i + k for i, w in enumerate(windows) if times[w] > 1 for k in range(8)}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)),
            len(covered), len(words) < 20 or 100 * len(covered) > 30 * len(words))


def test_measures_equal_plain_python(spark):
    rng = random.Random(11)
    parts = ["a", "b", "é", "日本", "#", "*x*", "\n", "\n", " \t", "\u00a0", "\r\n", "word", "|", "a b c d e f g h i"]
    texts = [" ".join(rng.choices(parts, k=rng.choice((0, 3, 30, 300)))) for _ in range(150)] + [None, "", " \n ", GOOD * 2000]
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: tuple(r)[1:7] for r in line_quality.line_quality(frame).collect()}
    assert found == {i: measures(text or "") for i, text in enumerate(texts)}
