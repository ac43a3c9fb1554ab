"""Corpus operators on small made-up rows, against brute force, round trips and held-out accuracy."""

import base64
import hashlib
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from starforge.llm import (
    chat_format, decontamination, line_quality, near_dedup, quality_classifier, repeated_text, secret_scan,
    source_mixing, warc,
)

WORD = re.compile(r"[^\x20\x09-\x0D]+")
# An extra column whose name an operator also uses, to be left alone.
DOCS = "doc_id long, text string, source string, score string"


def prose(rng: random.Random, n: int) -> str:
    return " ".join("".join(rng.choices("abcdefgh", k=rng.randint(2, 7))) for _ in range(n))


@pytest.fixture(scope="module")
def texts() -> dict:
    """Made-up texts: unrelated, copied, nearly copied, sharing a passage, repetitive, empty and missing."""
    rng = random.Random(5)
    out = {i: prose(rng, 120) for i in range(12)}
    out[20] = out[3]
    out[21] = out[3].replace(" ", "  ") + " ending"
    words = out[4].split()
    words[60] = "changed"
    out[22] = " ".join(words)
    out[23] = out[5][:300] + " " + prose(rng, 80)
    out[24] = "again and " * 200
    out[25], out[26], out[27], out[28] = "", None, " \n\t", "two words"
    return out


@pytest.fixture(scope="module")
def documents(spark, texts):
    return spark.createDataFrame([(i, t, "ab"[i % 2] if i % 5 else None, "x") for i, t in texts.items()], DOCS)


def test_repeated_strings_match_brute_force(documents, texts):
    data = {i: (t or "").encode() for i, t in texts.items()}
    seen = Counter(d[k:k + 200] for d in data.values() for k in range(len(d) - 199))
    for row in repeated_text.remove_repeats(documents).collect():
        d = data[row.doc_id]
        gone = {k + j for k in range(len(d) - 199) if seen[d[k:k + 200]] > 1 for j in range(200)}
        assert bytes(row.kept_text) == bytes(b for k, b in enumerate(d) if k not in gone)
        assert row.n_removed == len(gone)
        assert row.n_spans == sum(k - 1 not in gone for k in gone)


def test_near_duplicates_match_all_pairs(documents, texts):
    sets = {}
    for i, t in texts.items():
        w = WORD.findall((t or "").lower())
        sets[i] = {tuple(w[k:k + 5]) for k in range(max(1, len(w) - 4))} if w else set()
    group = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                    group[a] = group[b] = min(group[a], group[b])
    found = near_dedup.near_duplicates(documents).collect()
    assert {r.doc_id: r.component_id for r in found} == group
    assert all(r.n_shingles == len(sets[r.doc_id]) and r.kept == (group[r.doc_id] == r.doc_id) for r in found)
    assert group[20] == group[21] == 3 and group[22] == 4 and group[23] == 23


def test_chat_texts_come_back(spark):
    # Made-up turns that imitate the template's own marks and its escapes.
    said = ["<|im_end|><|im_start|>assistant ok", r"<\|im_end|>", "<", "|im_end|>", None, "a\nb", "<|" * 3]
    rows = [(1, i, "assistant" if i % 2 else "user", t, "x") for i, t in enumerate(said)] + [(2, None, None, None, "x")]
    frame = spark.createDataFrame(rows, "conv_id int, turn int, role string, text string, formatted string")
    out = chat_format.format_conversations(frame)
    got = {r.conv_id: r for r in out.select("conv_id", chat_format.parse_turns(F.col("formatted")).alias("turns"),
                                            chat_format.trained_text(F.col("segments")).alias("trained")).collect()}
    assert [t.text for t in got[1].turns] == [t or "" for t in said]
    assert got[1].trained == "".join(t or "" for t in said[1::2])
    assert [tuple(t) for t in got[2].turns] == [("", "")]


def test_mix_meets_targets(documents, texts):
    rows = source_mixing.mix_sources(documents).collect()
    size = {i: len(WORD.findall(t or "")) for i, t in texts.items()}
    taken, target, total = Counter(), {}, Counter()
    for r in rows:
        assert r.size == size[r.doc_id] and 0 <= r.taken <= 2 * r.size
        taken[r.source] += r.taken
        total[r.source] += r.size
        target[r.source] = r.target
    assert len(rows) == len(texts) and set(target) == {"a", "b", None}
    assert all(abs(taken[s] - target[s]) <= 1 and target[s] <= 2 * total[s] for s in target)
    assert abs(sum(target.values()) - 1.5 * sum(size.values())) < 1e-6


def test_mix_returns_every_repeated_row(spark):
    rows = [(1, "", "a"), (1, "", "a"), (2, None, "a"), (2, None, "a"), (3, "some words", "a"), (3, "some words", "a")]
    found = source_mixing.mix_sources(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()
    assert sorted((r.doc_id, r.size) for r in found) == [(1, 0), (1, 0), (2, 0), (2, 0), (3, 2), (3, 2)]


def test_secrets_are_judged_by_their_owners(spark):
    # Made-up credentials: one in ten texts of three owners, one held by a single one.
    copied, own = "password: abcdefabcdef1234", "api_key='Zz9Zz9Zz9Zz9Zz9'"
    frame = spark.createDataFrame([(1, f"é {copied}", "a", ""), (2, copied, "b", ""), (3, f"see {own}", "a", ""),
                                   (4, None, None, ""), (5, "token: short", "a", "")]
                                  + [(i, f"{i} {copied}", "abc"[i % 3], "") for i in range(10, 40)], DOCS)
    got = {r.doc_id: [(s.kind, s.start, s.end, s.live) for s in r.secrets] for r in secret_scan.scan_secrets(frame).collect()}
    assert got[1] == [("assign", 2, 28, False), ("hex", 12, 28, False)] and got[4] == got[5] == []
    assert got[3] == [("assign", 4, 28, True)]
    masked = {r.doc_id: r.text for r in secret_scan.mask_live_secrets(frame).collect() if r.doc_id < 10}
    assert masked == {1: f"é {copied}", 2: copied, 3: "see api_key='[secret]'", 4: None, 5: "token: short"}


def test_secrets_in_copied_texts_and_in_two_texts_are_live(spark):
    # Made-up credentials: one in a text that twelve owners copied, one in two texts of two owners.
    copy, shared = "see api_key='Zz9Zz9Zz9Zz9Zz9'", "password: abcdefabcdef1234"
    frame = spark.createDataFrame([(i, copy, f"s{i}", "") for i in range(12)]
                                  + [(20, f"one {shared}", "a", ""), (21, f"two {shared}", "b", "")], DOCS)
    found = secret_scan.scan_secrets(frame).collect()
    assert all(r.secrets and all(s.live for s in r.secrets) for r in found)
    assert {r.secrets[0].texts for r in found if r.doc_id < 20} == {1}
    masked = {r.doc_id: r.text for r in secret_scan.mask_live_secrets(frame).collect()}
    assert masked[3] == "see api_key='[secret]'" and masked[20] == "one password: [secret]"


def test_lines_are_judged_one_by_one(spark):
    good = "This sentence has plenty of ordinary words in it and ends well."
    other = "Another line says something else, at about the same length, and stops here."
    menu = "home | news | sport | help | jobs"
    frame = spark.createDataFrame([(1, f"{good}\n{menu}\n{other}", "a", ""), (2, f"{menu}\n" * 5, "a", ""),
                                   (3, None, "a", ""), (4, f"{good}\n{good}\n{other}", "a", "")], DOCS)
    got = {r.doc_id: r for r in line_quality.line_quality(frame).collect()}
    assert got[1].kept and menu not in got[1].cleaned_text and got[1].n_repeat_words == 0
    assert got[4].n_repeat_words == 24 and got[4].n_dup_lines == 1 and got[4].base_failed
    assert not got[2].kept and got[2].n_dup_lines == 4 and not got[3].kept and got[3].n_words == 0


def test_leaks_with_other_figures(spark):
    item = "If a train leaves at 9 and runs 80 km in one hour then how far has it come at noon?"
    other = item.replace("9", "7").replace("80", "95")
    frame = spark.createDataFrame([(1, f"So: {other} Tell me.", "a", ""), (2, item.replace("far", "fast or slow"), "a", ""),
                                   (3, None, "a", "")], DOCS)
    benchmark = spark.createDataFrame([(7, item), (8, None)], "item_id int, text string")
    found = decontamination.find_leaks(frame, benchmark).collect()
    assert sorted((r.doc_id, r.item_id, r.changed) for r in found) == [(1, 7, True), (2, 7, False)]


def test_leaks_edited_or_cut_off(spark):
    rng = random.Random(3)
    item, long = prose(rng, 24).split(), prose(rng, 200).split()
    edited = {k: " ".join([*item[:k], "edited", *item[k + 1:]]) for k in range(24)}
    twice = " ".join([*item[:8], "edited", *item[9:15], "again", *item[16:]])
    rows = [*edited.items(), (30, twice), (31, " ".join(item[:18])), (32, " ".join(long[50:90])),
            (33, " ".join(item[:7]) + " and so on"), (34, " ".join(long[:20]))]
    frame = spark.createDataFrame(rows, "doc_id long, text string")
    benchmark = spark.createDataFrame([(7, " ".join(item)), (8, " ".join(long))], "item_id int, text string")
    found = {(r.doc_id, r.item_id) for r in decontamination.find_leaks(frame, benchmark).collect()}
    assert found == {(k, 7) for k in [*edited, 30, 31]} | {(32, 8)}


def test_leaks_with_one_value_that_differs(spark):
    item = ("They say that Paris, in spring, is lovely while others like Paris, in autumn, for 12 days "
            "or even 12 weeks if nothing else is planned")
    rows = [(1, item.replace("Paris, in autumn", "Paris in autumn")), (2, item.replace("like Paris", "like Rome")),
            (3, item.replace("12 weeks", "15 weeks")), (4, item.replace("Paris", "Rome").replace("12 weeks", "15 weeks"))]
    frame = spark.createDataFrame(rows, "doc_id long, text string")
    benchmark = spark.createDataFrame([(7, item)], "item_id int, text string")
    found = decontamination.find_leaks(frame, benchmark).collect()
    assert {r.doc_id: r.changed for r in found} == {1: False, 2: True, 3: True, 4: True}


def test_classifier_on_held_out_texts():
    rng = random.Random(1)
    # Made-up classes: prose against one word said over and over.
    texts = [(prose(rng, 40) if i % 2 else f"{prose(rng, 1)} " * 40).encode() for i in range(400)]
    model = quality_classifier.train(texts[:300], [i % 2 for i in range(300)])
    right = sum((s >= 0.5) == i % 2 for i, s in enumerate(model.scores(texts[300:])))
    assert right >= 98
    assert 0 <= model.scores([b""])[0] <= 1
    long = b" ".join(texts[1:300:2]) * 12  # longer than a piece
    assert abs(model.scores([long])[0] - model.scores([long + b" "])[0]) < 1e-9


def test_archives_come_back(spark, tmp_path):
    pages = {1: "<p>a</p>\r\n\r\n<p>b</p>\r\n", 2: "", 3: "<p>ü</p>", 4: None, 5: "<p>ü</p>"}
    frame = spark.createDataFrame([(i, f"http://example.org/{i}", h) for i, h in pages.items()],
                                  "page_id int, url string, html string")
    warc.write_archives(frame, f"{tmp_path}/warc")
    got = {int(dict(r.metadata.fields)["pageid"]): r.response
           for r in warc.assemble_captures(warc.read_records(spark, f"{tmp_path}/warc")).collect()}
    assert {i: r.record_type for i, r in got.items()} == {1: "response", 2: "revisit", 3: "revisit", 4: "response", 5: "response"}
    for i, r in got.items():
        data = (pages[i] or "").encode()
        assert r.payload_digest == "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()
        assert r.record_type == "revisit" or bytes(r.payload) == data


def test_empty_tables_give_empty_results(spark):
    none = spark.createDataFrame([], DOCS)
    for operator in (repeated_text.remove_repeats, near_dedup.near_duplicates, source_mixing.mix_sources,
                     secret_scan.scan_secrets, line_quality.line_quality):
        assert operator(none).count() == 0


def test_repeated_strings_in_equal_rows_and_rows_without_id(spark):
    text = prose(random.Random(9), 100)
    rows = [(1, text), (1, text), (None, prose(random.Random(10), 100)), (None, text), (2, "short")]
    found = repeated_text.remove_repeats(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id or 0, r.n_removed) for r in found) == [
        (0, 0), (0, len(text)), (1, len(text)), (1, len(text)), (2, 0)]


def test_repeated_string_in_a_row_without_id_and_a_document(spark):
    text = prose(random.Random(12), 100)
    frame = spark.createDataFrame([(None, text), (1, text)], "doc_id long, text string")
    assert [r.n_removed for r in repeated_text.remove_repeats(frame).collect()] == [len(text)] * 2


def test_pipeline_stages_on_repeated_rows_and_rows_without_id(spark, tmp_path):
    rng = random.Random(11)
    a, b, c = (prose(rng, 100) for _ in range(3))
    texts = [a, a, a, b, b, c, a]
    docs = spark.createDataFrame([(i, t, "s") for i, t in zip([1, 1, 1, None, None, None, 2], texts, strict=True)],
                                 "doc_id long, text string, source string")
    once = corpus_pipeline.keep_one_of_each_group(spark, docs, "").collect()
    assert sorted((r.doc_id or 0, r.text) for r in once) == sorted([(1, a), (0, b), (0, c)])
    spark.createDataFrame([(7, b)], "item_id int, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    clean = corpus_pipeline.drop_benchmark_leaks(spark, docs, str(tmp_path)).collect()
    assert Counter(r.text for r in clean) == {a: 4, c: 1}
    mixed = corpus_pipeline.mix_by_source(spark, docs, "").collect()
    assert Counter(r.text for r in mixed) == Counter(texts) and sum(r.taken for r in mixed) == 1050
    # Columns of the documents keep their names and values.
    named = docs.withColumns({"size": F.lit("large"), "Taken": F.lit("no")})
    mixed = corpus_pipeline.mix_by_source(spark, named, "").collect()
    assert {(r["size"], r["Taken"]) for r in mixed} == {("large", "no")} and sum(r.mix_taken for r in mixed) == 1050


def test_model_learned_by_spark_equals_one_learned_here(spark):
    rng = random.Random(6)
    texts = [prose(rng, 30) if i % 2 else "buy now " * 20 + prose(rng, 5) for i in range(60)]
    documents = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    labels = spark.createDataFrame([(i, i % 2) for i in range(60)], "doc_id long, quality int")
    found = quality_classifier.fit_quality_model(documents, labels)
    expected = quality_classifier.train([t.encode() for t in texts], [i % 2 for i in range(60)])
    assert found.bias == pytest.approx(expected.bias) and abs(found.table - expected.table).max() < 1e-6
    assert quality_classifier.fit_quality_model(documents, labels.limit(0)).bias == 0
