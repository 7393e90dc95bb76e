import os

import numpy as np
import pytest

import corpus_pipeline
from chainmart.llm.jaccard_join import candidate_keys, near_duplicates


def test_moderately_edited_copy_is_dropped(spark):
    # Made-up texts: the second has a passage of its own at the end, the third is another text.
    words = [f"w{i}" for i in range(100)]
    texts = [" ".join(words), " ".join(words + [f"new{i}" for i in range(18)]), " ".join(reversed(words))]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert near_duplicates(docs).where("doc_id != component_id").isEmpty()
    kept = corpus_pipeline.keep_one_of_near_copies(spark, docs, "")
    assert sorted(r.doc_id for r in kept.collect()) == [0, 2]


@pytest.mark.parametrize("percent", [80, 90])
def test_similar_sets_share_one_of_few_keys(percent):
    pick = np.random.default_rng(1)
    for size in [*range(1, 60), 500, 3000, 20_000]:
        for _ in range(5):
            one = np.unique(pick.integers(0, 1 << 64, size, np.uint64))
            extra = pick.integers(0, 1 << 64, (100 - percent) * size // percent, np.uint64)
            fewer = one[pick.permutation(size) < -(-percent * size // 100)]
            keys = candidate_keys(one, percent)
            assert len(keys) < 3 * size + 50
            for other in (np.unique(np.concatenate([one, extra])), np.sort(fewer)):
                assert np.intersect1d(keys, candidate_keys(other, percent)).size


def test_tokens_can_be_put_in_mixed_order(spark):
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR names no folder of tokenizer files")
    # Made-up texts, stored source by source, each document used twice.
    rows = [(i // 2, f"text number {i // 2}", "en", "a" if i < 1000 else "b") for i in range(2000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    out = corpus_pipeline.encode_pieces(spark, docs, "").select("doc_id", "source", "position").collect()
    assert len({r.position for r in out}) == len(rows) and all(0 <= r.position < 1 for r in out)
    first = sorted(out, key=lambda r: r.position)[:1000]
    assert 400 < sum(r.source == "a" for r in first) < 600
