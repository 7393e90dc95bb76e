import hashlib
import math
import os
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from chainmart.llm import jaccard_join
from chainmart.llm.files import store
from chainmart.llm.jaccard_join import near_duplicates
from chainmart.llm.language_model import fit_ngrams, score_texts
from chainmart.llm.piece_tokens import PieceModel, decode_tokens, encode_texts, read_model
from chainmart.llm.quality_classifier import fit_quality, score_quality
from chainmart.llm.quality_rules import apply_rules, text_measures
from chainmart.llm.repeated_spans import remove_repeated_spans
from chainmart.llm.source_mixing import mix_sources
from tests.llm.texts import odd_documents, smallest_reachable, words_of


@pytest.fixture(scope="module")
def odd(spark):
    texts, docs = odd_documents(spark)
    return texts, docs.cache()


def by_id(rows, *columns):
    return {r.doc_id: tuple(r[c] for c in columns) for r in rows if r.doc_id is not None}


def test_measures_match_plain_counts(odd):
    texts, docs = odd
    got = by_id(text_measures(docs).collect(), "n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words")
    for i, text in enumerate(texts):
        words, lines = words_of(text), [x for x in (text or "").split("\n") if words_of(x)]
        phrases = [tuple(words[k : k + 5]) for k in range(len(words) - 4)]
        seen = Counter(phrases)
        covered = {k + j for k, p in enumerate(phrases) if seen[p] > 1 for j in range(5)}
        symbols = sum(c in "#*$%&|<>" for c in text or "")
        assert got[i] == (len(words), sum(map(len, words)), symbols, len(lines), len(lines) - len(set(lines)), len(covered))


def test_rules_reject_short_repeating_and_symbol_texts(spark):
    # Made-up texts, some deliberately corrupted.
    good = "The cat and the dog went to the park with a ball, and it was a fine day for them."
    cases = {1: (good, True, []), 2: ("The cat and the dog", False, []), 3: ("of the cat to be so " * 9, False, []), 4: (good.replace(" ", "## "), False, ["symbols"]), 5: (good.upper(), False, ["stop_words"])}
    docs = spark.createDataFrame([(k, v[0]) for k, v in cases.items()], "doc_id long, text string")
    for r in apply_rules(text_measures(docs)).collect():
        assert r.kept == cases[r.doc_id][1]
        assert r.base_failed == (r.doc_id in (2, 3))
        assert set(cases[r.doc_id][2]) <= set(r.broken_rules)


@pytest.mark.parametrize("tile_shingles, size, percent", [(2_000_000, 3, 90), (400, 3, 90), (2_000_000, 5, 80), (400, 5, 80)])
def test_near_duplicates_match_all_pairs(odd, tile_shingles, size, percent):
    texts, docs = odd
    sets = []
    for text in texts:
        words = words_of(text, lower=True)
        sets.append({tuple(words[k : k + size]) for k in range(len(words) - size + 1)} or ({tuple(words)} if words else set()))
    links = []
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= percent * len(a | b):
                links.append((i, j))
    roots = smallest_reachable(list(range(len(texts))), links)
    assert len(links) > 20
    rows = near_duplicates(docs, size, percent, tile_shingles).collect()
    assert len(rows) == docs.count()
    assert by_id(rows, "n_shingles", "component_id") == {i: (len(s), roots[i]) for i, s in enumerate(sets)}
    assert [r.component_id for r in rows if r.doc_id is None] == [roots[25]]


def test_texts_that_share_only_a_passage_are_not_compared(spark, monkeypatch):
    """A passage joins all texts to one large group; few but the near copies in it are dealt out."""
    passage = " ".join(f"p{i}" for i in range(50))
    texts = [f"{passage} " + " ".join(f"w{n}_{i}" for i in range(200)) for n in range(60)]
    texts += [t + " end" for t in texts[:3]]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    dealt = {}

    def counted(table, label):
        stored = store(table, label)
        dealt[label] = stored.count()
        return stored

    monkeypatch.setattr(jaccard_join, "store", counted)
    found = {r.doc_id: r.component_id for r in near_duplicates(docs, 5, 80, tile_shingles=4000).collect()}
    assert found == {i: i % 60 for i in range(63)}
    assert dealt["candidates"] > 50 and dealt["tiles"] < 10


def test_each_text_of_a_repeated_doc_id_keeps_its_links(spark):
    # Made-up texts: each is near the next only, and the first and last neighbours share a doc_id.
    chain = [[f"w{i}" for i in range(400)]]
    for k in (60, 130, 200, 270, 340):
        chain.append([*chain[-1][:k], *(f"x{k + j}" for j in range(12)), *chain[-1][k + 12 :]])
    for order in (1, -1):
        rows = [(i, " ".join(t)) for i, t in zip((9, 5, 7, 6, 8, 5), chain[::order])]
        found = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string").coalesce(1)).collect()
        assert {r.component_id for r in found} == {5}


@pytest.mark.parametrize("window, anchor, common, edge_bits", [(20, 8, 20_000, 64), (5, 2, 3, 1)])
def test_repeated_spans_match_plain_search(odd, window, anchor, common, edge_bits):
    """Also with first hashes of one bit, which unequal windows share, and with windows dealt out to many tasks."""
    texts, docs = odd
    seen, expected = set(), {}
    for i, text in enumerate(texts):
        words, gone = words_of(text), set()
        for k in range(len(words) - window + 1):
            run = tuple(words[k : k + window])
            if run in seen:
                gone.update(range(k, k + window))
            seen.add(run)
        kept = " ".join(w for k, w in enumerate(words) if k not in gone)
        expected[i] = (len(words), len(gone), hashlib.sha256(kept.encode()).hexdigest())
    found = remove_repeated_spans(docs, window, anchor, common, edge_bits)
    rows = found.select("row.doc_id", "row.text", "row.edge", "n_words", "n_removed", "kept_sha256", "spans").collect()
    assert len(rows) == docs.count()
    assert by_id(rows, "n_words", "n_removed", "kept_sha256") == expected
    assert sum(n for _, n, _ in expected.values()) > 100
    assert all(r.text == texts[r.doc_id] for r in rows if r.doc_id is not None and not r.n_removed)
    for r in rows:
        for span in (r.spans or ()) if r.doc_id is not None else ():
            n = span.n_windows + window - 1
            here, there = words_of(texts[r.doc_id])[span.start :][:n], words_of(texts[span.from_doc])[span.from_start :][:n]
            assert here == there and (span.from_doc, span.from_start) < (r.doc_id, span.start)


def discount(counts):
    """What is taken off counts of 0, 1, 2 and more; half the count where it cannot be estimated."""
    n, out = [sum(c == k for c in counts) for k in range(5)], [0.0, 0.5, 1.0, 1.5]
    share = n[1] / (n[1] + 2 * n[2]) if n[1] else 0
    for k in (1, 2, 3):
        value = k - (k + 1) * share * n[k + 1] / n[k] if n[k] else 0
        out[k] = value if 0 < value < k else out[k]
    return out


@pytest.mark.parametrize("order", [2, None, 4])
def test_language_model_matches_plain_formula(odd, order):
    texts, docs = odd
    train = [i for i in range(len(texts)) if i % 4]
    tokens = [[*words_of(t, lower=True), "</s>"] for t in texts]
    model = fit_ngrams(docs.where("doc_id % 4 != 0").dropDuplicates(["doc_id"]), **({"order": order} if order else {}))
    order = order or 3
    counts = Counter(w for i in train for w in tokens[i])

    def grams(words):
        padded = ["<s>"] * (order - 1) + words
        return [tuple(padded[k : k + order]) for k in range(len(words))]

    seen = {order: Counter(g for i in train for g in grams(tokens[i]))}
    for n in range(order - 1, 0, -1):
        plain = Counter(g[-n:] for i in train for g in grams(tokens[i]))
        seen[n] = Counter(g[1:] for g in seen[n + 1])
        seen[n].update({g: plain[g] - seen[n][g] for g in seen[n] if g[0] == "<s>"})  # nothing stands before a start
    taken, after = {n: discount(c.values()) for n, c in seen.items()}, defaultdict(list)
    for c in seen.values():
        for g, n in c.items():
            after[g[:-1]].append(n)

    def chance(gram):
        n, low = seen[len(gram)][gram], taken[len(gram)]
        if gram[:-1] not in after:
            return chance(gram[1:])
        left = sum(low[min(x, 3)] for x in after[gram[:-1]])
        return (n - low[min(n, 3)] + left * (chance(gram[1:]) if gram[1:] else 1 / (len(counts) + 1))) / sum(after[gram[:-1]])

    context = next(g[:-1] for g in seen[order] if g[-2] == "bar")
    assert sum(chance((*context, w)) for w in counts) + chance((*context, "unseen")) == pytest.approx(1)
    size = sum(counts.values())
    for r in score_texts(docs, model).where("doc_id is not null").collect():
        words = tokens[r.doc_id]
        assert (r.n_tokens, r.n_known) == (len(words), sum(counts[w] > 0 for w in words))
        assert r.base_score == pytest.approx(sum(math.log10((counts[w] + 0.1) / (size + 0.1 * (len(counts) + 1))) for w in words))
        assert r.score == pytest.approx(sum(math.log10(chance(g)) for g in grams(words)), rel=1e-6)


def test_classifier_separates_held_out_texts(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    labels = spark.read.parquet(f"{sf001}/labels.parquet")
    scores = score_quality(docs, fit_quality(docs, labels.where("doc_id % 3 != 0"))).select("row.doc_id", "score")
    held = scores.join(labels.where("doc_id % 3 = 0"), "doc_id").collect()
    right = sum((r.score >= 0.5) == (r.quality == 1) for r in held)
    assert len(held) > 50 and right / len(held) > 0.93


def test_classifier_scores_odd_rows(spark, odd):
    _, docs = odd
    labels = spark.createDataFrame([(1, None), (None, 1), (12, 1), (13, 0), (13, 0)], "doc_id long, quality int")
    rows = score_quality(docs, fit_quality(docs, labels)).select("row.*", F.col("score").alias("result")).collect()
    assert len(rows) == docs.count() and all(0 <= r.result <= 1 for r in rows)
    none = score_quality(docs, fit_quality(docs, labels.limit(0)))
    assert {r.score for r in none.collect()} == {0.5}


@pytest.fixture(scope="module")
def piece_model():
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR names no folder of tokenizer files")
    return read_model()


@pytest.mark.parametrize("chunk", [100_000, 60])
def test_tokens_are_the_librarys_and_decode(odd, piece_model, chunk):
    texts, docs = odd
    library = PieceModel(piece_model).library
    short = docs.where("length(text) < 1500 or text is null")
    rows = decode_tokens(encode_texts(short, piece_model, chunk), piece_model).select("row.doc_id", "row.tokens", F.col("tokens").alias("ids"), "restored", "decoded").collect()
    assert len(rows) == short.count()
    for r in rows:
        assert r.restored
        if r.doc_id is not None:
            assert r.ids == library.encode(texts[r.doc_id] or "")
            assert r.decoded == (texts[r.doc_id] or "")


def test_chunks_without_any_space(piece_model):
    from chainmart.llm.piece_tokens import settle_cuts

    model = PieceModel(piece_model)
    text, size, reach = "▁" + "internationalisationsomethingelse日本" * 3, 11, model.longest
    slices = [(text[max(k - reach, 0) : k + size + reach], min(k, reach), min(k + size, len(text)) - max(k - reach, 0)) for k in range(0, len(text), size)]
    spans = settle_cuts([model.transfer(*s) for s in slices])
    traced = [i for s, a, b in zip(slices, spans, spans[1:]) for i in model.trace(*s, a, b)]
    assert traced == model.library.encode(text[1:])


def test_mix_meets_its_limits(odd):
    texts, docs = odd
    size = F.size(F.array_remove(F.split(F.coalesce("text", F.lit("")), r"[ \t-\r]+"), "")) + 1
    held = {r.source: r.n for r in docs.groupBy("source").agg(F.sum(size).alias("n")).collect()}
    largest = max(len(words_of(t)) + 1 for t in texts)

    def uses(**options):
        mixed = mix_sources(docs, **options).select("row.doc_id", "row.source", "row.text", "row.key", "position")
        assert mixed.where("position < 0 or position >= 1").isEmpty()
        return mixed

    flat = uses(max_repeats=50.0)
    got = {r.source: r.n for r in flat.groupBy("source").agg(F.sum(size).alias("n")).collect()}
    assert max(got.values()) - min(got.values()) <= largest
    assert flat.select("doc_id").distinct().count() == docs.select("doc_id").distinct().count()

    twice = uses(max_repeats=1.2)
    got = {r.source: r.n for r in twice.groupBy("source").agg(F.sum(size).alias("n")).collect()}
    assert all(held[s] <= got[s] <= 1.2 * held[s] + largest for s in held)

    small = uses(budget=2000)
    assert abs(small.agg(F.sum(size)).first()[0] - 2000) <= largest * len(held)


def test_empty_tables(spark, piece_model):
    docs = spark.createDataFrame([], "doc_id long, text string, source string")
    labels = spark.createDataFrame([], "doc_id long, quality int")
    results = [
        apply_rules(text_measures(docs)),
        near_duplicates(docs),
        remove_repeated_spans(docs),
        score_texts(docs, fit_ngrams(docs)),
        score_quality(docs, fit_quality(docs, labels)),
        decode_tokens(encode_texts(docs, piece_model), piece_model),
        mix_sources(docs),
    ]
    assert [r.count() for r in results] == [0] * len(results)
