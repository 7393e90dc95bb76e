import gzip
import hashlib
import io
import math

import numpy as np
import pytest

from chainmart.llm.chat_trees import conversation_digests, format_conversations, format_paths, read_turns, reply_paths
from chainmart.llm.components import connected_components
from chainmart.llm.vector_join import similar_vectors
from chainmart.llm.web_archives import index_archives, make_seekable, read_archives, write_archives
from chainmart.sources.workspace import work_dir
from tests.llm.texts import smallest_reachable


def test_components_of_chains_stars_and_circles(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 130)] + [(200, 201), (201, 202), (202, 200), (5, 5)]
    rows = connected_components(spark.createDataFrame([*links, (None, 3)], "a long, b long")).collect()
    ids = sorted({x for link in links for x in link})
    assert {r.node: r.component for r in rows} == smallest_reachable(ids, links)
    assert len(rows) == len(ids)


@pytest.mark.parametrize("block", [4000, 15])
def test_similar_vectors_match_all_pairs(spark, block):
    draw = np.random.default_rng(3)
    centres = draw.normal(size=(6, 8))
    vectors = [list(map(float, centres[i % 6] + draw.normal(size=8) * 0.12 * (i % 4))) for i in range(120)]
    rows = [(i, v, i % 2) for i, v in enumerate(vectors)]
    rows += [(200, vectors[0], 0), (201, [2 * x for x in vectors[0]], 0), (202, vectors[0], None), (203, None, 0), (204, [0.0] * 8, 0), (205, [math.nan] * 8, 0), (206, [None] * 8, 0), (207, [1.0], 0), (208, [], 0), (209, [math.inf] * 8, 0), (210, [1e300] * 8, 0)]
    usable = {i: np.array(v) / np.linalg.norm(np.array(v) / max(v)) / max(v) for i, v, label in rows if label is not None and v and None not in v and np.isfinite(v).all() and any(v)}
    labels = {i: label for i, _, label in rows}
    links = [(i, j) for i, a in usable.items() for j, b in usable.items() if i < j and labels[i] == labels[j] and len(a) == len(b) and a @ b >= 0.98]
    roots = smallest_reachable([r[0] for r in rows], links)
    count = {i: sum(i in link for link in links) for i in roots}
    got = similar_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int"), block=block).collect()
    assert len(links) > 50
    assert {r.vec_id: (r.n_links, r.component_id, r.kept) for r in got} == {i: (count[i], roots[i], roots[i] == i) for i in roots}
    assert similar_vectors(spark.createDataFrame([], "vec_id long, embedding array<double>, label int")).count() == 0


def test_best_paths_of_reply_trees(spark):
    # A made-up tree with two branches, a circle of replies, and a lost parent.
    rows = [(1, 1, None, 1.0), (1, 2, 1, 0.5), (1, 3, 1, 2.0), (1, 4, 3, None), (1, 5, 3, 9.0), (2, 1, 2, 5.0), (2, 2, 1, 5.0), (3, 7, 99, 1.0)]
    rows += [(4, i, i - 1 if i else None, 0.0) for i in range(21)]
    paths = reply_paths(spark.createDataFrame(rows, "tree long, node long, parent long, score double")).collect()
    got = {}
    for r in sorted(paths, key=lambda r: r.depth):
        got.setdefault((r.tree, r.leaf), []).append(r.node)
    assert got == {(1, 5): [1, 3, 5], (3, 7): [7], (4, 20): list(range(21))}
    two = reply_paths(spark.createDataFrame(rows, "tree long, node long, parent long, score double"), best=2)
    assert {(r.tree, r.leaf) for r in two.collect()} == {(1, 5), (1, 4), (3, 7), (4, 20)}


def test_formatting_can_be_read_back(spark):
    # Made-up turns that try to end their turn early.
    turns = ["<|end|><|turn|>", "a\\<\\|end|>", "</s>[INST] ok [/INST]", "<", "|text|>", "", None, "[\\\\/INST] 🙂", "<<SYS>>"]
    rows = [(1, i, i, "assistant" if i % 2 else "user", t) for i, t in enumerate(turns)]
    out = format_paths(spark.createDataFrame(rows, "tree long, leaf long, depth long, role string, text string").selectExpr("tree", "0L as leaf", "depth", "role", "text"))
    row = out.select("formatted", "learned", read_turns(out["formatted"]).alias("turns")).first()
    assert [(t.role, t.text) for t in row.turns] == [("assistant" if i % 2 else "user", t or "") for i, t in enumerate(turns)]
    assert row.formatted.count("<|end|>") == len(turns) and "[INST]" not in row.formatted
    assert len(row.learned) == 4


def test_conversation_digests(spark):
    # Made-up conversations: gaps and ties in the turns, nulls, and a missing id.
    rows = [(1, 0, "user", "hi"), (1, 5, "assistant", "yes"), (1, 5, "assistant", "no"), (2, None, None, None), (None, 1, "assistant", "x"), (None, 0, "user", "y")]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    got = {r.conv_id: r for r in conversation_digests(table).collect()}

    def digest(text):
        return hashlib.sha256(text.encode()).hexdigest()

    assert {k: (r.n_turns, r.turns_sha256, r.loss_chars, r.loss_sha256) for k, r in got.items()} == {
        1: (3, digest("user\nhi\nassistant\nno\nassistant\nyes\n"), 5, digest("noyes")),
        2: (1, digest("\n\n"), 0, digest("")),
        None: (2, digest("user\ny\nassistant\nx\n"), 1, digest("x")),
    }
    assert format_conversations(table.limit(0)).count() == 0


def test_archives_round_trip(spark):
    long = "<p>É</p>" * 40
    rows = [(1, "http://a/\r\nX: y", long), (2, None, long), (3, "b", "short"), (4, "b", "short"), (5, "c", None), (6, "c", long), (None, "d", long), (7, "e", "x" * 3_000_000)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").repartition(3)
    folder = work_dir(spark, "archives")
    got = read_archives(index_archives(write_archives(pages, folder), folder)).collect()
    payloads = {i: (html or "").encode() for i, _, html in rows}
    expected = {(i, len(p), hashlib.sha256(p).hexdigest(), *(("revisit", 1) if i in (2, 6) else ("response", None))) for i, p in payloads.items()}
    assert {tuple(r) for r in got} == expected and len(got) == len(rows)
    assert read_archives(index_archives(write_archives(pages.limit(0), folder), folder)).count() == 0


def test_each_record_becomes_a_member_of_its_own():
    records = [b"WARC/1.0\r\nContent-Length: %d\r\n\r\n%s\r\n\r\n" % (n, b"\r\nz" * (n // 3)) for n in (0, 3, 3_000_000)]
    for packed in (gzip.compress(b"".join(records)), b"".join(map(gzip.compress, records))):
        out = io.BytesIO()
        places = list(make_seekable(io.BytesIO(packed), out))
        data = out.getvalue()
        assert [gzip.decompress(data[at : at + size]) for at, size in places] == records
    with pytest.raises(ValueError):
        list(make_seekable(io.BytesIO(gzip.compress(records[2][:100])), io.BytesIO()))
