import os
import random
import zlib
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from orderloom.llm import token_ids
from orderloom.llm.packing import (
    assemble_sequences,
    pack_pieces,
    plan_packing,
    tokenize_into_pieces,
)
from orderloom.llm.queries import default_tokenizer, packed_pieces
from orderloom.llm.token_ids import ByteLevelEncoder, Encoder, load_encoder
from tests.llm.support import EDGE_CASE_CORPUS, create_docs_df, create_dirty_docs_df


def compute_reference_chunks(texts, tokenizer_file, capacity):
    tokenizer = Tokenizer.from_file(tokenizer_file)
    pieces = {}
    for doc_id, text in texts.items():
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4"
        )
        for piece_index, end in enumerate(reversed(range(len(ids), 0, -capacity))):
            start = max(end - capacity, 0)
            pieces[doc_id, piece_index] = start, end - start, ids[start:end].tobytes()
    return pieces


def pack_sequentially(lengths, capacity):
    lengths, sequences = sorted(lengths, reverse=True), []
    large = [length for length in lengths if 3 * length > capacity]
    small = lengths[len(large) :]
    while large:
        sequences.append([large.pop(0)])
        if fitting_lengths := [
            length for length in large if length + sequences[-1][0] <= capacity
        ]:
            sequences[-1].append(fitting_lengths[0])
            large.remove(fitting_lengths[0])
    for length in small:
        if candidates := [
            sequence for sequence in sequences if sum(sequence) + length <= capacity
        ]:
            max(candidates, key=sum).append(length)
        else:
            sequences.append([length])
    return sorted(map(sum, sequences))


def get_sequence_lengths(placements):
    """Return the sorted sequence lengths, asserting that there are no gaps or overlaps."""
    sequence_lengths = defaultdict(int)
    for sequence_id, offset, length in sorted(placements):
        assert offset == sequence_lengths[sequence_id]
        sequence_lengths[sequence_id] += length
    return sorted(sequence_lengths.values())


@settings(deadline=None, database=None, max_examples=300)
@given(st.lists(st.integers(1, 18), max_size=80))
def test_histogram_plan_matches_sequential_packing(lengths):
    placements, ranks = [], defaultdict(list)
    for length, rank, first_id, n_sequences, per_sequence, offset in plan_packing(
        Counter(lengths), 18
    ):
        for i in range(n_sequences * per_sequence):
            placements.append(
                (
                    first_id + i // per_sequence,
                    offset + i % per_sequence * length,
                    length,
                )
            )
            ranks[length].append(rank + i)
    assert ranks == {
        length: list(range(count)) for length, count in Counter(lengths).items()
    }
    assert get_sequence_lengths(placements) == pack_sequentially(lengths, 18)


def test_fragment_encoding_matches_full_text_encoding(monkeypatch):
    monkeypatch.setattr(token_ids, "_REMEMBERED_BYTES", 400_000)
    rng = random.Random(5)
    tokenizer_json = Path(default_tokenizer()).read_text(encoding="utf-8")
    parts = [
        *" \n\t\r\x1c\x85\xa0\u3000as'1—.,é<",
        "  ",
        "\n\n",
        "the",
        "...",
        "<|endoftext|>",
    ]
    texts = pa.array(
        "".join(rng.choices(parts, k=rng.randrange(12))) for _ in range(20_000)
    )
    encoder = load_encoder(tokenizer_json)
    reference = Encoder(Tokenizer.from_str(tokenizer_json))
    assert isinstance(encoder, ByteLevelEncoder)
    for batch in (texts[:900], texts, texts[5:50], pa.array(["", ""]), pa.array(["a"])):
        assert all(map(np.array_equal, encoder.encode(batch), reference.encode(batch)))


def test_plan_size_does_not_grow_with_corpus_size():
    counts = np.random.default_rng(4).integers(1, 10**10, 2048).tolist()
    assert len(plan_packing(dict(enumerate(counts, start=1)), 2048)) < 10 * 2048
    with pytest.raises(ValueError):
        plan_packing({2049: 1}, 2048)


def test_report_packs_every_piece_into_nearly_full_sequences(
    spark, sample_data, sample_texts
):
    rows = packed_pieces(spark, sample_data).collect()
    pieces = compute_reference_chunks(sample_texts, default_tokenizer(), 2048)
    assert sorted(row[:5] for row in rows) == sorted(
        (*key, start, length, zlib.crc32(ids))
        for key, (start, length, ids) in pieces.items()
    )
    sequence_lengths = get_sequence_lengths(
        (row.sequence_id, row.offset, row.length) for row in rows
    )
    assert sequence_lengths == pack_sequentially([row.length for row in rows], 2048)
    assert sum(sequence_lengths) > 0.99 * 2048 * len(sequence_lengths)


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_edge_case_documents_round_trip_through_packing(spark, name):
    tokenizer_file = os.path.join(os.path.dirname(default_tokenizer()), name)
    packed_df = pack_pieces(
        tokenize_into_pieces(
            create_dirty_docs_df(spark, EDGE_CASE_CORPUS), tokenizer_file, 64
        ),
        64,
    )

    actual = []
    for _, ids, doc_ids, offsets in assemble_sequences(packed_df).collect():
        assert len(ids) <= 4 * 64
        ends = [*offsets[1:], len(ids) // 4]
        actual += [
            (doc_id, ids[4 * start : 4 * end])
            for doc_id, start, end in zip(doc_ids, offsets, ends)
        ]
    pieces = compute_reference_chunks(EDGE_CASE_CORPUS, tokenizer_file, 64)
    assert sorted(actual) == sorted(
        (doc_id, ids) for (doc_id, _), (_, _, ids) in pieces.items()
    )


def test_empty_input_returns_no_rows(spark):
    assert (
        pack_pieces(
            tokenize_into_pieces(create_docs_df(spark, {}), default_tokenizer())
        ).collect()
        == []
    )
