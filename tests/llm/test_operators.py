"""The training-data operators against brute force, exact round trips and held-out accuracy, on
small rows that include null, empty, repeated and very long ones."""

import itertools
import os
import random
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from tremor.llm import (
    encoding,
    graph_search,
    html_text,
    language_id,
    line_dedup,
    packing,
    range_coder,
    shingle_join,
    speculative_bpe,
    token_archive,
    toxicity,
    vector_dedup,
)
from tremor.llm.components import components
from tremor.llm.queries import word_tokenizer

LONG = "seismic waves travel through rock " * 4000
TEXTS = [
    (3, "The first tremor, near the coast.\nA line that two documents share\nshort"),
    (1, "a line that two documents SHARE  \nshort\n\nAnother line, only here"),
    (2, None),
    (4, ""),
    (5, LONG),
    (6, LONG + "again"),
    (7, "<|endoftext|> Ünïcode İstanbul don't 12,345 \x00 日本語"),
    (7, "<|endoftext|> Ünïcode İstanbul don't 12,345 \x00 日本語"),
    (None, "no number at all"),
]


@pytest.fixture(scope="module")
def documents(spark):
    rows = [(i, t, "clash", 1.5) for i, t in TEXTS]
    return spark.createDataFrame(rows, "doc_id long, text string, node string, owner double").repartition(3)


@pytest.fixture(scope="module")
def ids():
    library = Tokenizer.from_file(word_tokenizer())
    return [library.encode(t or "", add_special_tokens=False).ids for _, t in TEXTS]


def as_ids(raw):
    return np.frombuffer(raw, "<u4").tolist()


def nulls_last(rows):
    return sorted(rows, key=lambda r: tuple((x is None, x) for x in r))


@pytest.mark.parametrize("n, bound", [(0, 2), (1, 5), (1500, 3), (9000, 50_000)])
def test_range_coder_round_trip(n, bound):
    ids = np.random.default_rng(n).integers(0, bound, n).astype(np.uint32)
    assert range_coder.decode(range_coder.encode(ids)).tolist() == ids.tolist()


def test_range_coder_meets_rare_ids_after_sure_predictions():
    draw = np.random.default_rng(7)
    ids = np.zeros(60_000, np.uint32)
    ids[draw.integers(0, len(ids), 80)] = draw.integers(0, 49_000, 80)
    coded = range_coder.encode(ids)
    assert range_coder.decode(coded).tolist() == ids.tolist()
    assert len(coded) < len(ids) / 10


def test_encoder_starts_afresh_when_its_table_is_full(ids):
    library = encoding.library_encoder(encoding.tokenizer_text(word_tokenizer()))
    small = encoding.ChunkEncoder(library._encode, remembered=3)
    for (_, text), expected in zip(TEXTS, ids):
        assert small.encode([text])[0].tolist() == expected


def test_damaged_block_is_noticed():
    block = bytearray(range_coder.encode(np.arange(5000, dtype=np.uint32) % 700))
    block[len(block) // 2] ^= 1
    with pytest.raises(ValueError):
        range_coder.decode(bytes(block))


def test_token_archive_round_trip(spark, documents, ids, tmp_path):
    token_archive.write(documents, str(tmp_path / "tokens"), word_tokenizer(), 2)
    found = token_archive.read(spark, str(tmp_path / "tokens")).collect()
    expected = [(i, x + [2]) for (i, _), x in zip(TEXTS, ids)]
    assert nulls_last((r.doc_id, as_ids(r.ids)) for r in found) == nulls_last(expected)
    start = 0
    for row in sorted(found, key=lambda r: r.start):
        assert row.start == start
        start += len(row.ids) // 4


def test_speculative_encoding_is_exact(documents, ids):
    library = Tokenizer.from_file(word_tokenizer())
    found = speculative_bpe.round_trip(documents, word_tokenizer()).collect()
    expected = [(i, x, library.decode(x, skip_special_tokens=False)) for (i, _), x in zip(TEXTS, ids)]
    assert nulls_last((r.doc_id, as_ids(r.ids), r.decoded) for r in found) == nulls_last(expected)


def test_packing_places_every_id_once(documents, ids):
    rows = packing.pack(documents.where("doc_id <> 7"), word_tokenizer(), 1).collect()
    texts = {i: x + [1] for (i, _), x in zip(TEXTS, ids)}
    for doc, whole in texts.items():
        if doc not in (7, None):
            own = sorted((r for r in rows if r.doc_id == doc), key=lambda r: r.start)
            assert [x for r in own for x in as_ids(r.ids)] == whole
    for _, window in itertools.groupby(sorted(rows, key=lambda r: (r.sequence_id, r.offset)), lambda r: r.sequence_id):
        window = list(window)
        assert [r.offset for r in window] == list(itertools.accumulate([0, *(r.length for r in window[:-1])]))
        size = sum(r.length for r in window)
        assert size == window[0].window <= 2048 and size & (size - 1) == 0


def test_line_dedup(documents):
    kept = {(r.doc_id, r.text, r.n_lines, r.n_dropped) for r in line_dedup.drop_repeated_lines(documents).collect()}
    assert (1, TEXTS[1][1], 4, 0) in kept
    assert (3, "The first tremor, near the coast.\nshort", 3, 1) in kept
    assert {(2, "", 1, 0), (4, "", 1, 0), (None, "no number at all", 1, 0), (7, TEXTS[7][1], 1, 0)} <= kept
    assert line_dedup.drop_repeated_lines(documents.limit(0)).count() == 0


def similar_groups(texts, width, similarity):
    sets = {}
    for doc, text in texts:
        words = text.lower().split()
        sets[doc] = {tuple(words[i : i + width]) for i in range(max(1, len(words) - width + 1))} if words else set()
    group = {d: d for d in sets}
    for a, b in itertools.combinations(sorted(sets), 2):
        if sets[a] and len(sets[a] & sets[b]) >= similarity * len(sets[a] | sets[b]) - 1e-9:
            low, high = sorted((group[a], group[b]))
            group = {d: low if g == high else g for d, g in group.items()}
    return group


@pytest.mark.parametrize("width, similarity", [(3, 0.9), (5, 0.8)])
def test_shingle_join_matches_brute_force(spark, width, similarity):
    rng = random.Random(width)
    texts = []
    for i in range(25):
        words = [rng.choice("abcdefghijklmnopqrst") + str(rng.randint(0, 30)) for _ in range(rng.choice((1, 4, 12, 60, 300)))]
        for _ in range(rng.randint(1, 6)):
            copy = list(words)
            for _ in range(rng.randint(0, max(1, len(words) // 40))):
                copy[rng.randrange(len(copy))] = "changed" + str(rng.random())
            texts.append((len(texts), " ".join(copy)))
    texts += [(len(texts), ""), (len(texts) + 1, "")]
    frame = spark.createDataFrame(texts, "doc_id long, text string")
    found = shingle_join.near_duplicates(frame, width, similarity)
    assert {r.doc_id: r.component_id for r in found.collect()} == similar_groups(texts, width, similarity)


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(60)] + [(100, 101), (7, 7)], "a long, b long")
    found = {r.node: r.component for r in components(links).collect()}
    assert found == {**{i: 0 for i in range(61)}, 100: 100, 101: 100}


@pytest.fixture(scope="module")
def vectors():
    rng = np.random.default_rng(1)
    base = rng.normal(size=(40, 16))
    near = base[rng.integers(0, 40, 160)] + rng.normal(0, 0.05, (160, 16))
    rows = [(i, v.tolist(), i % 2) for i, v in enumerate([*base, *near, base[0], base[0]])]
    odd = [(900, None, 0), (901, [0.0] * 16, 0), (902, [float("nan")] * 16, 0), (903, base[1].tolist(), None)]
    return rows + odd


SCHEMA = "vec_id long, embedding array<double>, label int"


def test_vector_dedup_matches_brute_force(spark, vectors):
    found = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in
             vector_dedup.near_duplicates(spark.createDataFrame(vectors, SCHEMA), 0.98).collect()}
    group, links = {i: i for i, _, _ in vectors}, {i: 0 for i, _, _ in vectors}
    for (i, x, k), (j, y, m) in itertools.combinations(vectors[:-4], 2):
        if k == m and np.dot(x, y) / np.linalg.norm(x) / np.linalg.norm(y) >= 0.98:
            links[i] += 1
            links[j] += 1
            low, high = sorted((group[i], group[j]))
            group = {d: low if g == high else g for d, g in group.items()}
    assert found == {i: (links[i], group[i], group[i] == i) for i, _, _ in vectors}


def test_graph_search_finds_the_nearest(spark, vectors):
    frame = spark.createDataFrame(vectors, SCHEMA)
    found = graph_search.nearest(frame, frame.where("vec_id % 10 = 0")).collect()
    sound = [(i, np.array(x)) for i, x, _ in vectors if i not in (900, 901, 902)]
    hits = total = 0
    for i, x in sound:
        if i % 10 == 0:
            near = sorted((-round(float(x @ y / np.linalg.norm(x) / np.linalg.norm(y)), 12), j) for j, y in sound if j != i)[:5]
            hits += len({j for _, j in near} & {r.vec_id for r in found if r.query_id == i})
            total += 5
    assert len(found) == total and hits >= 0.95 * total


def test_graph_search_ranks_by_exact_cosines(spark):
    # All around the query, at distances that single precision can't tell apart.
    around = np.random.default_rng(4).normal(size=(40, 15))
    around /= 2 * np.linalg.norm(around, axis=1, keepdims=True)
    rows = [(0, [1.0] + [0.0] * 15)] + [(i, [1.0, *(x * (1 - i * 1e-9))]) for i, x in enumerate(around, 1)]
    frame = spark.createDataFrame([(i, [float(c) for c in x]) for i, x in rows], "vec_id long, embedding array<double>")
    found = graph_search.nearest(frame, frame.where("vec_id = 0")).orderBy("rank").collect()
    assert [r.vec_id for r in found] == [40, 39, 38, 37, 36]


def held_out(number, parts):
    return zlib.crc32(str(number).encode()) % parts == 1


@pytest.fixture(scope="module")
def labelled(spark):
    root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    documents = spark.read.parquet(f"{root}/documents.parquet").where("text is not null and doc_id < 6000")
    return documents.join(spark.read.parquet(f"{root}/labels.parquet"), "doc_id").toPandas()


def test_toxicity_on_held_out_rows(labelled):
    test = labelled["doc_id"].map(lambda i: held_out(i, 5))
    known, new = labelled[~test], labelled[test]
    said = toxicity.fit(known["text"].tolist(), known["toxic"].tolist()).score(new["text"].tolist()) >= 0.5
    assert said[new["toxic"] == 1].mean() > 0.75
    assert said[new["toxic"] == 0].mean() < 0.03


def test_swapped_terms_hardly_change_the_score():
    # Made up for the test: hostile texts name one group more often than neutral ones do.
    texts = [f"she is a vile{i % 3} person" for i in range(60)] + [f"he is in town {i % 7}" for i in range(60)]
    texts += [f"she reads book {i % 7}" for i in range(10)]
    toxic = [1] * 60 + [0] * 70
    gap = [np.ptp(toxicity.fit(texts, toxic, fairness=f).score(["he reads a book", "she reads a book"])) for f in (0, 5)]
    assert gap[1] <= gap[0]


def test_language_on_held_out_rows(spark, labelled):
    test = labelled["doc_id"].map(lambda i: held_out(i, 3))
    known = labelled[~test].groupby("lang").head(60)
    network = language_id.train(known["text"].tolist(), known["lang"].tolist(), passes=2, words=8000)
    new = labelled[test].head(200)
    rows = [*zip(new["text"], new["lang"]), (None, "und"), ("", "und"), ("123 !?", "und")]
    found = language_id.identify(spark.createDataFrame(rows, "text string, lang string"), network).collect()
    assert np.mean([r.lang == r.lang_pred for r in found]) > 0.95
    assert all(r.lang_pred == "und" and r.lang_score == 0 for r in found if r.lang == "und")


def test_recurrent_gradients():
    network = language_id.Network.new(["a", "b"])
    network.weights = {k: v.astype(np.float64) + 0.01 for k, v in network.weights.items()}
    words, language = [b"tremor", b"ab"], np.array([0, 1])

    def loss():
        data, mask = language_id._batch(words)
        states = np.concatenate([network._read(way, data, mask) for way in ("forth", "back")], axis=2)
        chance = network._output(states)[:, np.arange(2), language]
        return -(np.log(chance) * mask).sum() / mask.sum()

    slopes = network.slopes(words, language)
    for name, at in (("forth_state", (1, 2)), ("back_gates", (3, 4)), ("forth_byte", (ord("r"), 5)), ("out", (6, 1))):
        weight = network.weights[name]
        weight[at] += 1e-2
        up = loss()
        weight[at] -= 2e-2
        assert slopes[name][at] == pytest.approx((up - loss()) / 2e-2, rel=0.05, abs=1e-4)
        weight[at] += 1e-2


def test_html_text(spark):
    story = [f"Paragraph {i} of the story is long enough, with commas &amp; stops, to be read." for i in range(4)]
    page = (
        "<html><head><title>t</title><script>var x='<p>';</script></head><body><nav><ul><li><a href='/'>Home</a></ul></nav>"
        f"<div class='post'><h1>Headline</h1>{''.join(f'<p>{p}' for p in story)}</div>"
        "<section id='comments'><p>I liked this story, and I would read it again.</p></section><footer>&copy; us</footer>"
    )
    rows = [(1, page, "old"), (2, None, "old"), (3, "", "old")]
    model = html_text.train([page] * 20)
    found = {r.page_id: r.text for r in html_text.extract(spark.createDataFrame(rows, "page_id int, html string, text string"), model).collect()}
    assert found == {1: "\n".join(["Headline", *(p.replace("&amp;", "&") for p in story)]), 2: "", 3: ""}


@pytest.mark.parametrize(
    "page, texts",
    [
        ("<html><head><title>x</title><body><p>Story<p>goes on", ["Story", "goes on"]),
        ("<head><title>x</title><style>p {}</style>Story", ["Story"]),
        ("<div><button>Menu</div><p>Story</p>", ["Story"]),
        ("<select><option>One<p>Story</p><div>goes on</div>", ["Story", "goes on"]),
        ("<p>Story <button><div>Share</div></button>goes <svg><title>x</title></svg>on</p>", ["Story goes on"]),
        ("<p>Story<noscript><p>Switch scripts on</noscript></p><ul><li><button>Menu</button>One<li>Two</ul>", ["Story", "One", "Two"]),
    ],
)
def test_unclosed_elements_hide_no_text_after_them(page, texts):
    assert [t for t in html_text.PageTree(page).text if t] == texts


@pytest.mark.parametrize(
    "page",
    [
        "<div data-part='trigger'><p>Story</p></div>",
        "<![foo[ bar ]]><p>Story</p>",
        "<![ ><p>Story</p>",
        "<![if !IE]><p>Story</p><![endif]>",
    ],
)
def test_foreign_markup_does_not_stop_a_page(page):
    # Malformed sections and attribute values made up for the test.
    tree = html_text.PageTree(page)
    assert "Story" in tree.text and set(tree.part) == {-1}


def test_stages_keep_the_columns(spark, documents):
    import corpus_pipeline

    docs = documents.selectExpr("doc_id", "text", "'en' as lang", "'s' as source", "1L as n_chars")
    for _, stage in corpus_pipeline.STAGES[2:4]:
        docs = stage(spark, docs, "")
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"]
    assert docs.where("doc_id in (5, 6)").count() >= 1


@pytest.mark.parametrize("labels", [[], [(99, 1)], [(1, 1)]])
def test_documents_stay_without_usable_labels(spark, documents, tmp_path, labels):
    import corpus_pipeline

    spark.createDataFrame(labels, "doc_id long, toxic int").write.parquet(str(tmp_path / "labels.parquet"))
    docs = documents.selectExpr("doc_id", "text", "cast(null as string) as lang", "'s' as source", "1L as n_chars")
    kept = corpus_pipeline.without_toxic(spark, docs, str(tmp_path))
    assert kept.count() == len(TEXTS)
    named = corpus_pipeline.in_known_language(spark, kept, str(tmp_path)).collect()
    assert nulls_last((r.doc_id, r.text, r.lang) for r in named) == nulls_last((i, t, None) for i, t in TEXTS if t)


def test_texts_that_share_an_id_all_stay(spark):
    import corpus_pipeline

    alone, copied, other = (" ".join(f"{name}{i}" for i in range(30)) for name in ("rock", "wave", "sand"))
    rows = [(3, copied), (5, alone), (5, copied), (5, other), (5, other), (7, None), (7, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = corpus_pipeline.without_near_duplicates(spark, docs, "").collect()
    assert nulls_last(map(tuple, kept)) == nulls_last([(3, copied), (5, alone), (5, other), (7, None), (7, "")])


def test_plain_words_skip_the_steps_before_the_model(monkeypatch):
    import tokenizers

    text = encoding.tokenizer_text(word_tokenizer())
    library, asked = tokenizers.Tokenizer.from_str(text), []

    class Watched:
        model = library.model
        no_truncation, no_padding = library.no_truncation, library.no_padding

        def encode_batch(self, texts, **options):
            asked.extend(texts)
            return library.encode_batch(texts, **options)

    monkeypatch.setattr(tokenizers, "Tokenizer", type("Made", (), {"from_str": staticmethod(lambda _: Watched())}))
    words = "The tremor wasn't felt, in Zürich or xqzzkv 2022. It's over"
    ids, n = encoding.library_encoder.__wrapped__(text).encode([words, None, "felt"])
    expected = [library.encode(t, add_special_tokens=False).ids for t in (words, "", "felt")]
    assert ids.tolist() == sum(expected, []) and n.tolist() == [len(x) for x in expected]
    assert not {"the", "tremor", "felt", "xqzzkv", "over"} & set(" ".join(asked).split())


def test_texts_are_not_shuffled_to_drop_a_few_near_copies(spark, capsys):
    import corpus_pipeline

    texts = [" ".join(f"word{n * k}" for k in range(1, 60)) for n in range(1, 9)]
    rows = [(n, t) for n, t in enumerate([*texts, texts[0] + " more"])] + [(3, texts[3])]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = corpus_pipeline.without_near_duplicates(spark, docs, "")
    assert sorted(map(tuple, kept.collect())) == rows[:8]
    kept.explain()
    assert "BroadcastHashJoin [doc_id" in capsys.readouterr().out.split("LeftAnti")[0]


def test_a_word_is_learnt_once_whatever_marks_touch_it():
    learnt = []

    def encode(chunks):
        learnt.extend(chunks)
        return [[len(c)] for c in chunks]

    texts = ["(tremor) tremor! Tremor;tremor's 5tremor", None, "«Zürich» zürich? Zürich/tremor"]
    ids, n = encoding.ChunkEncoder(encode).encode(texts)
    assert [c for c in learnt if "tremor" in c] == ["tremor"]
    assert sum("zürich" in c.lower() for c in learnt) <= 2
    assert n[1] == 0 and n.sum() == len(ids)


def test_cut_texts_have_the_ids_of_whole_ones():
    library = Tokenizer.from_file(word_tokenizer())
    encoder = encoding.library_encoder(encoding.tokenizer_text(word_tokenizer()))
    # Made-up texts that set apostrophes, marks, accents and special tokens beside letters.
    parts = [*"aesStTdDvrlm''..,5 7\n(&<|>ÉüßÿÀ×÷ª日\x1c\xa0", "\u0301", "\u0338", "<|endoftext|>", "İ", "'ll", "'RE"]
    draw = np.random.default_rng(3)
    texts = ["".join(draw.choice(parts[: 30 + 15 * (i % 2)], i % 50)) for i in range(3000)]
    ids, n = encoder.encode(texts)
    expected = [e.ids for e in library.encode_batch(texts, add_special_tokens=False)]
    assert n.tolist() == [len(x) for x in expected]
    assert ids.tolist() == sum(expected, [])
