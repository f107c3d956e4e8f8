"""Detect credentials in text: known formats by regex, and unknown formats by low compressibility.

An identifier such as `default_session_timeout` consists of words already present in the surrounding
code or an identifier dictionary, so it adds few bytes when compressed after them. A random key adds
nearly its full length. Every long string in a sensitive context is scored this way with Zstandard.
"""

import functools
import re
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.llm.tasks import Columns, map_texts

# Known secret formats, as kind -> (regex whose group captures the secret, minimum secret length).
SECRET_PATTERNS = {
    "assign": (
        r"""(?i:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([\w+/.=-]+)""",
        8,
    ),
    "access": (r"(AKIA[A-Z0-9]{12,})", 16),
    "hex": (r"([0-9a-f]{32,})", 32),
}
NOVEL = "novel"

# Markers of a sensitive context: a credential keyword, a URL password, or a vendor's key prefix.
_SENSITIVE_KEYWORD_PATTERN = (
    r"(?i:passw|passphrase|pwd|secret|token|credential|auth|bearer|key|signature|cookie|session)"
    r"|://[\w.-]{1,64}:|\b(?:gh[opsu]_|glpat-|xox[abp]-|[sr]k[_-]|AIza|eyJ)"
)
# A candidate must start with a marker, or within this many characters after one.
_MAX_KEYWORD_DISTANCE = 40
_CONTEXT_CHARS = 1000
# A three-part JWT, or a long string optionally preceded by lines of Base64.
_CANDIDATE_PATTERN = re.compile(
    r"eyJ[\w-]++(?:\.[\w-]++){2}|(?:[A-Za-z0-9+/]{60,}+\r?\n)*[\w+/~-]{16,}+=*",
    re.ASCII,
)
_IDENTIFIER_PATTERN = (
    r"(?<![\w+/-])[a-z]{2,20}+(?:_[a-z]{2,20}+|[A-Z][a-z]{2,20}+){1,6}(?![\w+/-])"
)

# Words that are common in identifiers near credentials.
_CODE_WORDS = """
    access account address admin algorithm application authentication authorization backend base
    bucket cache callback certificate change check client config configuration connection content
    context controller cookie create credentials current database decode default delete development
    directory domain dummy enabled encode encryption endpoint environment error example exception
    expiration expires factory field file format from generate get handler header here host
    identifier identity index input insert instance interface internal invalid key length list load
    local location login manager management message method middleware missing name new null number
    object options parameter password path placeholder policy private production profile project
    property provider public read redirect refresh region replace repository request required reset
    resource response result sample scope secret security server service session set settings
    signature signing storage store string system temporary test the timeout token type update user
    username validate validation value variable verify version with your
""".split()
_ALPHABETS = ["abcdefghijklmnopqrstuvwxyz", "01234567890"]
_COMPRESSION_LEVEL = 15

_SPANS_SCHEMA = "spans array<struct<kind: string, start: long, end: long, novelty: double, match_start: long>>"


def find_common_identifiers(docs: DataFrame, limit: int = 1_000) -> list[str]:
    """Return the snake_case and camelCase identifiers with the highest document frequency.

    The result serves as the scan's compression dictionary. Only identifiers made of words qualify,
    so a leaked key still scores as novel no matter how often it was copied.
    """
    identifiers = F.array_distinct(
        F.regexp_extract_all("text", F.lit(_IDENTIFIER_PATTERN), 0)
    )
    counts_df = (
        docs.select(F.explode(identifiers).alias("name"))
        .groupBy("name")
        .count()
        .filter("count > 1")
    )
    return [
        row.name
        for row in counts_df.orderBy(F.desc("count"), "name").limit(limit).collect()
    ]


def find_secret_spans(
    text: Column | str, identifiers: Sequence[str] = (), min_novelty: float = 0.7
) -> Column:
    """Return secrets as a struct array of `kind`, `start`, `end`, `novelty` and `match_start`.

    Offsets are in code points and cover only the secret, with `end` exclusive. The full match begins
    at `match_start`, which for an assignment is the name before the secret. Spans are sorted by
    start, then by kind in `SECRET_PATTERNS` order. Within a kind, matches are leftmost and
    non-overlapping. Kind `NOVEL` marks strings not fully covered by known patterns whose `novelty`
    (compressed bytes added per character) is at least `min_novelty`. A null or empty text has no
    spans.
    """
    scan_fn = functools.partial(_scan_texts, tuple(identifiers), min_novelty)
    return map_texts(text, scan_fn, _SPANS_SCHEMA)["spans"]


def redact_spans(
    text: Column | str, spans: Column | str, mask: str = "[SECRET]"
) -> Column:
    """Replace spans from `find_secret_spans` with `mask`, merging overlaps. Nulls are preserved."""

    def redact_span(acc: Column, span: Column) -> Column:
        gap = F.substring(text, acc["end"] + 1, span["start"] - acc["end"])
        is_disjoint = span["start"] >= acc["end"]
        redacted = F.when(
            is_disjoint, F.concat(acc["done"], gap, F.lit(mask))
        ).otherwise(acc["done"])
        return F.struct(
            redacted.alias("done"), F.greatest(acc["end"], span["end"]).alias("end")
        )

    def append_remainder(acc: Column) -> Column:
        return F.concat(acc["done"], F.substr(text, acc["end"] + 1))

    initial_value = F.struct(
        F.lit("").alias("done"), F.lit(0).cast("long").alias("end")
    )
    return F.aggregate(spans, initial_value, redact_span, append_remainder)


class NoveltyScorer:
    """Scores a string by how much it increases the compressed size of its context."""

    def __init__(self, identifiers: Sequence[str] = ()):
        words = [*_CODE_WORDS, *_ALPHABETS]
        entries = [
            "".join(words).upper(),
            "".join(map(str.title, words)),
            *identifiers[::-1],
        ]
        dictionary = zstandard.ZstdCompressionDict(
            " ".join(entries).encode(), zstandard.DICT_TYPE_RAWCONTENT
        )
        dictionary.precompute_compress(level=_COMPRESSION_LEVEL)
        self._compress = zstandard.ZstdCompressor(
            _COMPRESSION_LEVEL, dictionary
        ).compress
        # Zstandard learns letter frequencies from the frame, not the dictionary. Priming the frame
        # with plain words makes unknown words compress better than random strings, even in a
        # single-line text.
        self._primer = "_".join(words)

    def novelty(self, candidate: str, context: str) -> float:
        """Return compressed bytes added per character, ignoring copies of the candidate nearby."""
        baseline = f"{self._primer}\n{context.replace(candidate, '')}\n".encode()
        added_bytes = len(self._compress(baseline + candidate.encode())) - len(
            self._compress(baseline)
        )
        return added_bytes / len(candidate)


_get_novelty_scorer = functools.lru_cache(maxsize=1)(NoveltyScorer)


def _scan_texts(
    identifiers: tuple[str, ...], min_novelty: float, texts: pa.Array
) -> Columns:
    # Prefilter with a single DFA regex pass so that most texts skip the slower search for offsets.
    prefilter_pattern = "|".join(
        [
            _SENSITIVE_KEYWORD_PATTERN,
            *(pattern for pattern, _ in SECRET_PATTERNS.values()),
        ]
    )
    kinds = [*SECRET_PATTERNS, NOVEL]
    spans_by_row = [[] for _ in range(len(texts))]
    for row in np.flatnonzero(pc.match_substring_regex(texts, prefilter_pattern)):
        text = texts[row].as_py()
        spans = list(_match_known_patterns(text))
        is_covered = np.zeros(len(text), bool)
        for _, start, end, *_ in spans:
            is_covered[start:end] = True
        for start, end in _find_candidate_spans(text):
            if not is_covered[start:end].all():
                context = text[max(start - _CONTEXT_CHARS, 0) : end + _CONTEXT_CHARS]
                novelty = _get_novelty_scorer(identifiers).novelty(
                    text[start:end], context
                )
                if novelty >= min_novelty:
                    spans.append((NOVEL, start, end, novelty, start))
        spans_by_row[row] = sorted(
            spans, key=lambda span: (span[1], kinds.index(span[0]))
        )
    return (spans_by_row,)


def _match_known_patterns(text: str) -> Iterator[tuple[str, int, int, None, int]]:
    for kind, (pattern, min_length) in SECRET_PATTERNS.items():
        for match in re.finditer(pattern, text, re.ASCII):
            if len(match[1]) >= min_length:
                yield kind, *match.span(1), None, match.start()


def _find_candidate_spans(text: str) -> Iterator[tuple[int, int]]:
    """Yield the spans of long strings that closely follow or start with a sensitive keyword."""
    keyword_regex = re.compile(_SENSITIVE_KEYWORD_PATTERN, re.ASCII)
    for match in _CANDIDATE_PATTERN.finditer(text):
        start, end = match.span()
        if keyword_regex.search(
            text, max(start - _MAX_KEYWORD_DISTANCE, 0), start
        ) or keyword_regex.match(text, start):
            yield start, end
