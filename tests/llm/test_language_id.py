import math
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import texts_table, with_clashing_columns
from tillscope.llm.language_id import fit_languages
from tillscope.llm.queries import predicted_languages
from tillscope.llm.tables import read_corpus_table
from tillscope.session import create_local_dataframe

LABELLED = [("en", "the cat and the hat " * 5), ("de", "der hund und die würde " * 5)]


def fit(spark, rows, **options):
    return fit_languages(
        create_local_dataframe(spark, rows, "lang string, text string"), **options
    )


def reference_ppm_bits(train_texts: list[str], text: str, order: int) -> float:
    """Compute the code length of ``text`` in bits, byte by byte, using PPM method C with exclusion."""
    context_counts = defaultdict(Counter)
    for sample in train_texts:
        data = b"\n" * order + sample.encode()
        for pos in range(order, len(data)):
            for length in range(order + 1):
                context_counts[data[pos - length : pos]][data[pos]] += 1
    bits, data = 0.0, b"\n" * order + text.encode()
    for pos in range(order, len(data)):
        excluded = set()
        for length in range(order, -1, -1):
            counts = {
                byte: n
                for byte, n in context_counts[data[pos - length : pos]].items()
                if byte not in excluded
            }
            if counts:
                bits += math.log2(
                    (sum(counts.values()) + len(counts))
                    / counts.get(data[pos], len(counts))
                )
            if data[pos] in counts:
                break
            excluded |= set(counts)
        else:
            bits += math.log2(256 - len(excluded))
    return bits


@pytest.mark.parametrize("order", [0, 3, 6])
def test_code_lengths_match_reference_ppm(spark, order):
    rng = random.Random(order)
    train_texts = [
        "".join(rng.choices("aabbc é\0", k=rng.randrange(200))) for _ in range(8)
    ]
    texts = [
        "",
        "a",
        train_texts[0],
        *("".join(rng.choices("abc éz😀", k=rng.randrange(60))) for _ in range(8)),
    ]
    (bits,) = fit(
        spark, [("xx", text) for text in train_texts], order=order
    ).code_lengths(pa.array(texts))
    assert bits == pytest.approx(
        [reference_ppm_bits(train_texts, text, order) for text in texts]
    )


def test_pruned_tree_respects_max_nodes_and_stays_normalized(spark):
    text = "".join(random.Random(1).choices("aaaabbbccdefg ", k=20_000))
    tree = fit(spark, [("xx", text)], max_nodes=300).trees["xx"]
    assert 150 < len(tree.nodes) <= 300
    for context in (b"aaa", b"gfe", b"zzz"):
        ngrams = int.from_bytes(context) * 256 + np.arange(256)
        assert np.exp2(-tree.code_lengths(ngrams)).sum() == pytest.approx(1)


def test_unused_node_budget_of_rare_labels_is_reallocated(spark):
    text = "".join(random.Random(1).choices("aaaabbbccdefg ", k=20_000))
    rows = [("xx", text), *((f"stray{i}", "a") for i in range(100))]

    def get_tree_sizes(**options):
        return {
            lang: len(tree.nodes)
            for lang, tree in fit(spark, rows, **options).trees.items()
        }

    full_sizes = get_tree_sizes()
    assert get_tree_sizes(max_nodes=sum(full_sizes.values())) == full_sizes
    pruned_sizes = get_tree_sizes(max_nodes=2000)
    assert (
        1700 < sum(pruned_sizes.values()) <= 2000
        and pruned_sizes | {"xx": full_sizes["xx"]} == full_sizes
    )


def test_keeps_all_ngrams_without_max_nodes(spark):
    text = "".join(
        random.Random(2).choices([chr(code) for code in range(33, 127)], k=700_000)
    )
    padded = "\n" * 3 + text
    ngrams = {
        padded[end - length : end]
        for end in range(4, len(padded) + 1)
        for length in range(1, 5)
    }
    assert len(fit(spark, [("xx", text)]).trees["xx"].nodes) == len(ngrams) > 1_000_000


def test_handles_edge_case_rows(spark):
    model = fit(
        spark,
        [
            *LABELLED,
            ("fr", None),
            ("es", ""),
            (None, "unlabelled"),
            ("ga", LABELLED[0][1]),
        ],
    )
    assert list(model.trees) == ["de", "en", "ga"]
    texts = [
        None,
        "",
        "12 + 3 ²",
        "the hat",
        "the hat",
        "the cat " * 10 + "die würde " * 300_000,
        "語",
    ]
    docs = with_clashing_columns(texts_table(spark, texts), "score", "prediction")
    rows = model.identify(docs).drop("text").orderBy("doc_id").collect()
    assert [row.lang_pred for row in rows[:6]] == [
        "und",
        "und",
        "und",
        "en",
        "en",
        "de",
    ]
    assert [row.score for row in rows[:6]] == pytest.approx(
        [0, 0, 0, 0.5, 0.5, 1], abs=1e-3
    )
    assert (
        rows[0].bits_per_byte is None
        and rows[6].bits_per_byte > 8
        and rows[6].prediction == "extra"
    )
    assert model.identify(docs.limit(0)).collect() == []


def test_unseen_language_scores_low(spark):
    texts = [
        "the hat and the cat",
        "hyvää huomenta kaikille ystävilleni ja sukulaisilleni",
    ]
    known, unknown = (
        fit(spark, LABELLED)
        .identify(texts_table(spark, texts))
        .orderBy("doc_id")
        .collect()
    )
    assert (
        known.score > 0.99
        and unknown.score < 0.01
        and unknown.lang_pred in ("de", "en")
    )


def test_predicts_undetermined_without_training_labels(spark):
    [row] = fit(spark, []).identify(texts_table(spark, ["words"])).collect()
    assert (row.lang_pred, row.score) == ("und", 0)


def test_held_out_accuracy_on_sample_data(spark, data_dir):
    labels = dict(
        read_corpus_table(spark, data_dir, "documents")
        .select("doc_id", "lang")
        .collect()
    )
    rows = predicted_languages(spark, data_dir).collect()
    assert len(rows) == len(labels)
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0)
        and 0 <= row.score <= 1
        for row in rows
    )
    assert (
        np.mean([row.lang_pred == labels[row.doc_id] for row in rows if row.held_out])
        >= 0.97
    )
