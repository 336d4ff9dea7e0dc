import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import shingle_set
from tillscope.llm.batches import slice_by_bytes
from tillscope.llm.shingles import hashed_shingles, numbered_shingles

_PARTS = [
    "a",
    "A",
    "b",
    "É",
    "é",
    "\0",
    "abcdefgh",
    "abcdefghi",
    " ",
    " ",
    " ",
    "\n",
    "\x0b",
    "\xa0",
    "\x1c",
]
_TEXTS = st.lists(
    st.none() | st.lists(st.sampled_from(_PARTS), max_size=25).map("".join), max_size=6
)


@pytest.mark.parametrize("shingles", [hashed_shingles, numbered_shingles])
@settings(deadline=None, database=None)
@given(texts=_TEXTS, width=st.integers(1, 5))
def test_set_and_intersection_sizes_match_word_ngrams(shingles, texts, width):
    shingle_ids, offsets = shingles(
        pa.array(["skipped", *texts], pa.string())[1:], width
    )
    actual = [set(shingle_ids[start:stop]) for start, stop in zip(offsets, offsets[1:])]
    expected = [shingle_set(text, width) for text in texts]
    assert len(shingle_ids) == sum(map(len, expected))
    assert [len(a & b) for a in actual for b in actual] == [
        len(a & b) for a in expected for b in expected
    ]


def test_slice_by_bytes_covers_every_row_once():
    texts = pa.array(["x" * 7, None, "", "y" * 100, "z", "z" * 9])
    batches = [texts[row_slice].to_pylist() for row_slice in slice_by_bytes(texts, 8)]
    assert len(batches) > 1 and sum(batches, []) == texts.to_pylist()
