"""The ids that a tokenizer gives to chunks of texts, with each distinct word encoded only once."""

import copy
import functools
import json
import os

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from orderloom.llm.arrays import to_list_array, lengths_to_offsets
from orderloom.llm.tokens import strings_to_buffers, buffers_to_strings

_FRAGMENTS_PER_CALL = 64
# An encoder starts afresh when the fragments that it remembers take this much memory.
_REMEMBERED_BYTES = 2**25
# The bytes with which a white space character may begin in UTF-8.
_SPACE_STARTS = bytes(range(0x21)) + b"\xc2\xe1\xe2\xe3"
_IS_ASCII_LETTER = np.array([bytes([byte]).isalpha() for byte in range(256)])


class Encoder:
    """Encodes texts one by one, without special tokens, padding or truncation."""

    def __init__(self, tokenizer: Tokenizer):
        tokenizer.no_truncation()
        tokenizer.no_padding()
        self._tokenizer = tokenizer

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all the texts, and the offsets at which each text's ids lie."""
        ids = [self._ids([text]) for text in texts.to_pylist()]
        return np.concatenate(ids), lengths_to_offsets(list(map(len, ids)))

    def _ids(self, pieces: list[str]) -> np.ndarray:
        options = {"is_pretokenized": True, "add_special_tokens": False}
        return np.array(
            self._tokenizer.encode_batch_fast([pieces], **options)[0].ids, "<u4"
        )


class ByteLevelEncoder(Encoder):
    """The same ids several times faster, for a tokenizer that splits by the byte-level pattern.

    That pattern joins a word to the one space before it, but to no line feed or punctuation. The
    texts are cut at such places, and only fragments not seen before go through the tokenizer.
    """

    def __init__(self, tokenizer: Tokenizer):
        super().__init__(tokenizer)
        vocabulary = tokenizer.get_vocab()
        added = tokenizer.get_added_tokens_decoder()
        self._token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self._token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))
        self._token_bytes[list(added)] = [
            len(each.content.encode()) for each in added.values()
        ]
        others = _SPACE_STARTS + bytes(
            each.content.encode()[0] for each in added.values()
        )
        self._starts_word = np.array([byte not in others for byte in range(256)])
        self._known = pa.array([], pa.string())
        self._spellings = pa.array([], pa.list_(pa.uint32()))

    @staticmethod
    def suits(settings: dict) -> bool:
        """Whether the cuts leave the ids of a tokenizer with these settings unchanged."""
        splitter = settings["pre_tokenizer"]
        model = settings["model"]
        added = settings["added_tokens"]
        context_rules = ("lstrip", "rstrip", "single_word")
        return (
            settings["normalizer"] is None
            and splitter is not None
            and (splitter["type"], model.get("type")) == ("ByteLevel", "BPE")
            and splitter.get("use_regex", True)
            and not splitter["add_prefix_space"]
            and not (
                model.get("continuing_subword_prefix")
                or model.get("end_of_word_suffix")
            )
            and all(byte in model["vocab"] for byte in ByteLevel.alphabet())
            and not any(set(each["content"]) & set(" \n.,") for each in added)
            and not any(each[rule] for each in added for rule in context_rules)
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        data, text_offsets = strings_to_buffers(texts)
        cuts = self._cuts(data, text_offsets)
        fragments = buffers_to_strings(data, cuts).dictionary_encode()
        self._learn(fragments.dictionary)
        places = pc.index_in(fragments.dictionary, value_set=self._known)
        spelled = self._spellings.take(places.take(fragments.indices))
        firsts = spelled.offsets.to_numpy()[cuts.searchsorted(text_offsets)]
        return spelled.values.to_numpy(), firsts.astype(np.int64)

    def _learn(self, fragments: pa.Array) -> None:
        if self._known.nbytes + self._spellings.nbytes > _REMEMBERED_BYTES:
            self._known, self._spellings = self._known[:0], self._spellings[:0]
        new = fragments.filter(pc.invert(pc.is_in(fragments, value_set=self._known)))
        batches = np.array_split(np.asarray(new), len(new) // _FRAGMENTS_PER_CALL + 1)
        ids = np.concatenate([self._ids(batch.tolist()) for batch in batches])
        # The tokens spell the fragments byte for byte, which tells where each fragment's ids begin.
        offsets = lengths_to_offsets(self._token_bytes[ids]).searchsorted(
            strings_to_buffers(new)[1]
        )
        self._known = pa.concat_arrays([self._known, new])
        self._spellings = pa.concat_arrays(
            [self._spellings, to_list_array(offsets, ids)]
        )

    def _cuts(self, data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
        cuts = np.zeros(len(data) + 1, bool)
        inner = data[1:-1]
        cuts[text_offsets] = True
        gaps = np.flatnonzero((inner == ord(" ")) | (inner == ord("\n"))) + 1
        gaps = gaps[self._starts_word[data[gaps + 1]] & ~cuts[gaps + 1]]
        cuts[gaps] = cuts[gaps[data[gaps] == ord("\n")] + 1] = True
        marks = np.flatnonzero((inner == ord(".")) | (inner == ord(","))) + 1
        cuts[marks[_IS_ASCII_LETTER[data[marks - 1]]]] = True
        return np.flatnonzero(cuts)


def load_encoder(definition: str) -> Encoder:
    """A new encoder of the fastest kind that suits the content of a tokenizer file."""
    return copy.copy(_build_encoder_template(definition))


@functools.lru_cache(maxsize=1)
def _build_encoder_template(definition: str) -> Encoder:
    # A task has one core, on which the library's own threads would only get in each other's way.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    kind = (
        ByteLevelEncoder if ByteLevelEncoder.suits(json.loads(definition)) else Encoder
    )
    return kind(Tokenizer.from_str(definition))
