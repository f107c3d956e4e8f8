import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from orderloom.llm.arrays import window_hashes, window_argmin
from orderloom.llm.tasks import pack_blocks, unpack_blocks
from orderloom.llm.tokens import split_words
from tests.llm.brute_force import lines_of, sliding_windows, words_of

TEXT_LIST_STRATEGY = st.lists(
    st.none() | st.text("ab \n\t\x00é😀", max_size=40), max_size=6
)
no_deadline = settings(deadline=None, database=None)


@no_deadline
@given(TEXT_LIST_STRATEGY)
def test_word_and_line_splitting_matches_reference(texts):
    words = split_words(pa.array(["sliced off", *texts], pa.string())[1:])
    assert words.counts.tolist() == [len(words_of(text)) for text in texts]
    assert words.strings().to_pylist() == [
        word for text in texts for word in words_of(text)
    ]
    lines = words.lines(trimmed=True).strings().to_pylist()
    assert lines == [line for text in texts for line in lines_of(text)]


@no_deadline
@given(st.lists(st.text("a\x00", min_size=1, max_size=20), max_size=60))
def test_hashes_are_equal_iff_words_are_equal(words):
    hashes = split_words(pa.array([" ".join(words)])).hashes().tolist()
    assert len(set(zip(words, hashes))) == len(set(words)) == len(set(hashes))


@no_deadline
@given(TEXT_LIST_STRATEGY, st.randoms())
def test_removing_ranges_preserves_other_words(texts, rng):
    words = split_words(pa.array(texts, pa.string()))
    remove_mask = np.array([rng.random() < 0.5 for _ in range(len(words))], bool)
    mask_iter = iter(remove_mask)
    expected = [
        [word for word in words_of(text) if not next(mask_iter)] for text in texts
    ]
    assert (
        list(map(words_of, words.texts_without(*words.runs(remove_mask)).to_pylist()))
        == expected
    )


@no_deadline
@given(st.lists(st.integers(0, 3), max_size=60), st.integers(1, 12))
def test_window_argmin_and_hashes_match_reference(values, width):
    array = np.array(values, np.uint64)
    windows = sliding_windows(values, width)
    expected_argmin = [
        i + window.index(min(window)) for i, window in enumerate(windows)
    ]
    assert window_argmin(array, width)[: len(windows)].tolist() == expected_argmin
    hashes = window_hashes(array, width)[: len(windows)].tolist()
    assert len(set(zip(windows, hashes))) == len(set(windows)) == len(set(hashes))


@no_deadline
@given(
    st.lists(
        st.tuples(st.integers(0, 300), st.integers(-(2**63), 2**63 - 1), st.booleans())
    )
)
def test_pack_and_unpack_blocks_round_trip(records):
    partition_ids, *columns = np.array(records, np.int64).reshape(-1, 3).T
    dtypes = (np.int64, np.bool_)
    block_partition_ids, blocks = pack_blocks(partition_ids, columns, dtypes)
    assert block_partition_ids.tolist() == sorted(set(partition_ids.tolist()))
    unpacked = zip(
        *(
            column.tolist()
            for column in unpack_blocks(pa.array(blocks, pa.binary()), dtypes)
        )
    )
    assert list(unpacked) == [
        record[1:] for record in sorted(records, key=lambda r: r[0])
    ]
