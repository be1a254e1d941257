"""Ranked search, personal data, spelling variants and clashing column names, on small rows. All texts and
all personal data here are made up for the tests."""

import itertools
import math
import os
import random
import re
from collections import Counter

import numpy as np
import pytest

import corpus_pipeline
from tremor.llm import (
    graph_search,
    html_text,
    language_id,
    lexical_search,
    line_dedup,
    packing,
    personal_data,
    spelling_variants,
    vector_dedup,
)
from tremor.llm.queries import word_tokenizer
from tremor.sources.layers import work_folder

WORDS = ["tremor", "fault", "Küste", "wave", "WAVE", "x", "2022", "of", "the", "日本", "don't", "plate-edge"]


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(3)
    made = [" ".join(rng.choices(WORDS, k=rng.choice((1, 5, 30, 200)))) for _ in range(120)]
    return [*made, None, "", "...", "wave " * 20_000, made[0], made[0]]


def search_all(texts, items, k):
    """Scores every document for every item."""
    terms = [re.findall("[^\x00-\x2f\x3a-\x40\x5b-\x60\x7b-\x7f]+", (t or "").encode().lower().decode()) for t in texts]
    n_documents, n_words = sum(map(bool, terms)), sum(map(len, terms))
    held = Counter(t for x in terms for t in set(x))
    found = []
    for item, text in items:
        scores = []
        for doc_id, of in enumerate(terms):
            m = 50 + 50 * len(of) * n_documents // n_words
            score = 0
            for t in set((text or "").lower().split()) & set(of):
                weight = math.floor(1000 * math.log((2 * n_documents + 2) / (2 * held[t] + 1)))
                score += weight * (1_000_000_000 * of.count(t) // (1000 * of.count(t) + 20 * m))
            if score:
                scores.append((-score, doc_id))
        found += [(item, rank, doc_id, -s) for rank, (s, doc_id) in enumerate(sorted(scores)[:k], 1)]
    return sorted(found)


def test_search_finds_the_best_of_all_documents(spark, texts):
    documents = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    items = [(1, "tremor wave"), (2, "the 2022 küste 日本 x"), (3, None), (4, "unheard"), (5, "fault fault of")]
    path = os.path.join(work_folder(spark), "index")
    lexical_search.write_index(documents, path)
    found = lexical_search.search(documents, path, spark.createDataFrame(items, "item_id long, text string"), k=7)
    assert sorted(tuple(r) for r in found.collect()) == search_all(texts, items, 7)


def test_search_without_documents(spark):
    documents = spark.createDataFrame([], "doc_id long, text string")
    path = os.path.join(work_folder(spark), "index")
    lexical_search.write_index(documents, path)
    items = spark.createDataFrame([(1, "wave")], "item_id long, text string")
    assert lexical_search.search(documents, path, items).collect() == []


def test_plain_personal_data_follow_their_patterns():
    rng = random.Random(4)

    def expected(text):
        digits = lambda m: re.sub("[^0-9]", "", m[0])
        spans = [(m.start(), 0, m.end()) for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
        for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text):
            spans += [(m.start(), 1, m.end())] * all(int(p) <= 255 for p in m[0].split("."))
        for m in re.finditer(r"[0-9]([\x20-]?[0-9])+", text):
            doubled = sum(sum(divmod(int(d) * 2, 10)) for d in digits(m)[-2::-2]) + sum(map(int, digits(m)[-1::-2]))
            spans += [(m.start(), 2, m.end())] * (14 <= len(digits(m)) <= 19 and doubled % 10 == 0)
        for m in re.finditer(r"\+[0-9][\x20().0-9-]+[0-9]", text):
            spans += [(m.start(), 3, m.end())] * (10 <= len(digits(m)) <= 15)
        return sorted(spans)

    for _ in range(20_000):
        text = "".join(rng.choice(rng.choice(("0123456789", "@@..a_", "+ ()-", "a.é@1%"))) for _ in range(rng.randint(0, 40)))
        assert personal_data.plain_spans(text) == expected(text)
    assert personal_data.plain_spans("a" * 200_000 + "@" * 1000 + "1" * 200_000) == []


@pytest.fixture(scope="module")
def finder():
    return personal_data.train(["the waves were felt in the town and along the coast of the bay " * 3])


def test_disguised_personal_data_are_found(finder):
    examples = personal_data.examples(["people near the fault line felt a slow wave that went on for a minute "], 1500, seed=8)
    found = finder.spans([text for text, _ in examples])
    hits = [truth in {s[:3] for s in spans} for (_, truth), spans in zip(examples, found) if truth]
    wrong = [any(not plain for *_, plain in spans) for (_, truth), spans in zip(examples, found) if not truth]
    assert np.mean(hits) > 0.9 and np.mean(wrong) < 0.02


def test_redaction(spark, finder):
    rows = [(1, "mail jo@example.org or +1 (907) 555-0100.", "x"), (2, None, "y"), (3, "", "z"), (4, "nothing 2022", "w")]
    documents = spark.createDataFrame(rows, "doc_id long, text string, kind string")
    redacted = personal_data.redact(documents, finder)
    assert redacted.columns == documents.columns
    assert [r.text for r in redacted.orderBy("doc_id").collect()] == ["mail [email] or [phone].", None, "", "nothing 2022"]


def variants(counts):
    """Compares all words with each other."""

    def near(a, b):
        if abs(len(a) - len(b)) > 1 or a == b:
            return False
        a, b = sorted((a, b), key=len)
        at = next((i for i in range(len(a)) if a[i] != b[i]), len(a))
        return a[at:] == b[at + 1 :] or (len(a) == len(b) and a[at + 1 :] == b[at + 1 :])

    form, n_near = {}, {}
    for word, n in counts.items():
        others = [w for w in counts if near(word, w)]
        n_near[word] = len(others)
        best = min(others, key=lambda w: (-counts[w], w), default=None)
        if best and counts[best] >= 10 * n:
            form[word] = best
    root = lambda w: root(form[w]) if w in form else w
    return sorted((w, form.get(w), root(w), n, n_near[w], counts[form[w]] if w in form else None) for w, n in counts.items())


@pytest.mark.parametrize("letters,size", [("ab", 9), ("abcé", 5), ("aß", 14)])
def test_spelling_variants_equal_a_comparison_of_all_words(spark, letters, size):
    rng = random.Random(size)
    counts = {"".join(rng.choices(letters, k=rng.randint(1, size))): rng.choice((1, 2, 9, 30, 400, 5000)) for _ in range(250)}
    counts |= {"a" * 300: 1, "a" * 301: 10, "a" * 150 + "b" + "a" * 150: 100}
    rows = spark.createDataFrame([*counts.items(), (None, 3)], "word string, n long")
    assert sorted(tuple(r) for r in spelling_variants.group_variants(rows).collect()) == variants(counts)


def test_words_are_counted(spark):
    rows = spark.createDataFrame([("Tremors TREMORS, Überall überall2",), (None,), ("",)], "text string")
    counted = spelling_variants.count_words(rows)
    assert sorted(tuple(r) for r in counted.collect()) == [("tremors", 2), ("Überall", 1), ("überall", 1)]
    assert spelling_variants.group_variants(counted.limit(0)).collect() == []


@pytest.mark.parametrize("apart", [1e-3, 1e-4, 1e-5, 1e-6])
def test_graph_search_tells_near_copies_apart(apart):
    rng = np.random.default_rng(0)
    unit = lambda x: x / np.linalg.norm(x, axis=1, keepdims=True)
    others = unit(rng.normal(size=(300, 48)))
    vectors = np.concatenate([others, unit(others[0] + rng.normal(size=(60, 48)) * apart / 7)])
    asked = vectors[300:]
    found, _ = graph_search.Graph(vectors).search(asked)
    share = []
    for vector, near in zip(asked, found):
        near = near[near >= 0]
        near = near[np.argsort(((vectors[near] - vector) ** 2).sum(axis=1))][:6]
        share.append(len(set(near) & set(np.argsort(((vectors - vector) ** 2).sum(axis=1))[:6])) / 6)
    assert np.mean(share) >= 0.9


def test_clashing_columns_stay(spark):
    names = ["_dropped", "_owner", "_lines", "_kept", "_language", "number", "first_text"]
    rows = [(1, "the first long line\nof one", *names), (1, "another text with the number", *names), (2, "the first long line", *names)]
    documents = spark.createDataFrame(rows, ["doc_id", "text", *names])
    network = language_id.train(["the sea of the coast", "der Rand und das Meer"], ["en", "de"])
    near = corpus_pipeline.without_near_duplicates(spark, documents, "")
    for found in (line_dedup.drop_repeated_lines(documents), language_id.identify(documents, network), near):
        assert {tuple(r) for r in found.select(*names).collect()} == {tuple(names)}
        assert found.count() == 3


def test_small_partitions_load_all_step_groups(spark):
    documents = spark.range(64).selectExpr("id AS doc_id", "'a few words' AS text").repartition(16)
    packed = packing.pack(documents, word_tokenizer(), 1, groups=8)
    assert packed.select("step_group").distinct().count() >= 6


def test_page_nodes_are_chosen_as_a_search_of_all_choices_would():
    page = "<div><p>a</p><div><p>b</p><ul><li>c</li></ul></div></div><p>d</p>"
    other = "<ul><li>e</li></ul>"
    nodes = html_text.Nodes([html_text.PageTree(page), html_text.PageTree(other)])
    n, roots = len(nodes.parent), set(nodes.first[:-1])
    inner = {int(i) for i in np.flatnonzero(~nodes.is_text)}
    children = {i: [j for j in range(n) if nodes.parent[j] == i and j not in roots] for i in inner}

    def consistent(kept):
        return all(kept[nodes.parent[i]] for i in range(n) if kept[i]) and all(
            any(kept[j] for j in children[i]) for i in inner if kept[i]
        )

    choices = np.array([k for k in itertools.product([False, True], repeat=n) if consistent(k)])
    rng = np.random.default_rng(1)
    for _ in range(200):
        chance = rng.uniform(0.02, 0.98, n)
        scores = np.where(choices, np.log(chance), np.log(1 - chance)).sum(axis=1)
        assert (nodes.cut(chance) == choices[scores.argmax()]).all()


def test_vectors_are_compared_only_with_those_around_them():
    points = np.random.default_rng(2).normal(size=(3000, 8))
    seen, compared = np.zeros((3000, 3000), bool), 0
    for rows, others in vector_dedup._surroundings(points, 0.5):
        assert not seen[np.ix_(rows, others)].any()
        seen[np.ix_(rows, others)] = True
        compared += len(rows) * len(others)
    near = np.stack([np.linalg.norm(points - p, axis=1) <= 0.5 for p in points])
    assert seen[near].all() and compared < 0.2 * 3000**2
