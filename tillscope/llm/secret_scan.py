"""Detect credentials in text with regex patterns and sliding-window Shannon entropy."""

import math
import re
from bisect import bisect_right
from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import accumulate

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from tillscope.functions.names import column
from tillscope.llm.batches import make_text_udf

_SECRET_SPANS_TYPE = pa.list_(
    pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())])
)

_BASE64_CHARS = r"A-Za-z0-9+/_\-"
# Candidates of these lengths produce few or no sliding windows, so their full-string entropy is also checked.
_SHORT_KEY_LENGTHS = range(16, 33)


@dataclass(frozen=True)
class RegexRule:
    """Flag matches of ``pattern`` whose last group (or full match, if none) has at least ``min_length`` characters."""

    kind: str
    pattern: str
    min_length: int = 1

    def spans(self, text: str, allow_regex: re.Pattern) -> Iterator[tuple[int, int]]:
        """Yield the spans of the leftmost non-overlapping matches. Regex rules ignore the allow-list."""
        for match in re.finditer(self.pattern, text, re.ASCII):
            if len(match[match.lastindex or 0]) >= self.min_length:
                yield match.span()


@dataclass(frozen=True)
class CharacterClass:
    """Flag runs of ``alphabet`` where a sliding ``window`` has at least ``min_bits`` of entropy per character.

    ``whole_bits`` holds (length, threshold) pairs. A candidate of exactly that length is flagged in full if its
    entropy meets the threshold.
    """

    kind: str
    alphabet: str
    window: int
    min_bits: float
    whole_bits: tuple[tuple[int, float], ...] = ()

    @classmethod
    def for_keys(
        cls,
        kind: str,
        alphabet: str,
        symbols: int,
        window: int,
        min_bits: float | None = None,
    ) -> "CharacterClass":
        """Build a rule for keys drawn from ``symbols`` distinct characters, deriving any unspecified thresholds."""
        whole_bits = tuple(
            (length, entropy_threshold_for_recall(symbols, length))
            for length in _SHORT_KEY_LENGTHS
        )
        return cls(
            kind,
            alphabet,
            window,
            (
                entropy_threshold_for_recall(symbols, window)
                if min_bits is None
                else min_bits
            ),
            whole_bits,
        )

    @property
    def pattern(self) -> str:
        return f"[{self.alphabet}]{{{min([self.window, *dict(self.whole_bits)])},}}"

    def spans(self, text: str, allow_regex: re.Pattern) -> Iterator[tuple[int, int]]:
        """Yield the full span of short high-entropy candidates, and merged high-entropy windows for the rest."""
        threshold_by_length = dict(self.whole_bits)
        for candidate in self._candidates(text, allow_regex):
            length = len(candidate[0])
            if (
                length in threshold_by_length
                and next(window_entropies(candidate[0], length))
                >= threshold_by_length[length]
            ):
                yield candidate.span()
                continue
            start = end = -1
            for pos, entropy in enumerate(
                window_entropies(candidate[0], self.window), candidate.start()
            ):
                if entropy < self.min_bits:
                    continue
                if pos > end:
                    if start >= 0:
                        yield start, end
                    start = pos
                end = pos + self.window
            if start >= 0:
                yield start, end

    def _candidates(self, text: str, allow_regex: re.Pattern) -> Iterator[re.Match]:
        """Yield matches, skipping allow-listed ones and short incidental matches inside an allow-listed token."""
        token_spans = (
            token.span()
            for token in re.finditer(
                f"[{_BASE64_CHARS}]{{{_SHORT_KEY_LENGTHS[0]},}}", text
            )
        )
        allowed_spans = [
            (0, 0),
            *(span for span in token_spans if allow_regex.fullmatch(text, *span)),
        ]
        for candidate in re.finditer(self.pattern, text):
            _, allowed_end = allowed_spans[
                bisect_right(allowed_spans, (candidate.start(), len(text))) - 1
            ]
            is_incidental = (
                len(candidate[0]) < _SHORT_KEY_LENGTHS[-1]
                and candidate.end() <= allowed_end
            )
            if not is_incidental and not allow_regex.fullmatch(text, *candidate.span()):
                yield candidate


def entropy_threshold_for_recall(
    symbols: int, window: int, recall: float = 0.99
) -> float:
    """Return the per-character entropy that a ``recall`` fraction of random strings meet or exceed.

    The strings have length ``window`` and an alphabet of size ``symbols``. Entropy depends only on symbol
    frequencies, so the exact distribution is computed by counting the strings with each frequency pattern.
    """
    histogram = Counter()

    def count_strings(
        positions: int,
        unused_symbols: int,
        max_freq: int,
        prev_ties: int,
        ways: int,
        log_sum: float,
    ) -> None:
        histogram[log_sum] += ways * math.perm(unused_symbols, positions)
        for freq in range(2, min(max_freq, positions) + 1) if unused_symbols else ():
            ties = prev_ties + 1 if freq == max_freq else 1
            next_ways = ways * unused_symbols * math.comb(positions, freq) // ties
            count_strings(
                positions - freq,
                unused_symbols - 1,
                freq,
                ties,
                next_ways,
                log_sum + freq * math.log2(freq),
            )

    count_strings(window, symbols, window, 0, 1, 0.0)
    log_sums = sorted(histogram)
    cumulative_counts = list(accumulate(histogram[log_sum] for log_sum in log_sums))
    log_sum = next(
        log_sum
        for log_sum, count in zip(log_sums, cumulative_counts)
        if count / cumulative_counts[-1] >= recall
    )
    # Subtract an epsilon so that rounding error cannot exclude strings exactly on the threshold.
    return math.log2(window) - log_sum / window - 1e-9


# Match values assigned to credential-like names, cloud access key IDs, and long hexadecimal strings.
REGEX_RULES = (
    RegexRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        12,
    ),
    RegexRule("access", r"AKIA[A-Z0-9]+", 18),
    RegexRule("hex", r"[0-9a-f]{16,}"),
)

# Random hex and base64 windows have about 3.6 and 4.25 bits of entropy per character; names and paths have under 4.
CHARACTER_CLASSES = (
    CharacterClass.for_keys(
        "entropy_hex", "0-9a-fA-F", symbols=16, window=32, min_bits=3.1
    ),
    CharacterClass.for_keys(
        "entropy_base64", _BASE64_CHARS, symbols=62, window=24, min_bits=4.05
    ),
    CharacterClass.for_keys("entropy_base36", "a-z0-9", symbols=36, window=24),
    # Include all ten digits because base32 variants use different subsets.
    CharacterClass.for_keys("entropy_base32", "A-Z0-9", symbols=32, window=24),
)

# Known high-entropy false positives. Each pattern must match the full candidate and may use lookbehind.
ALLOW_LIST = (
    r"[0-9]+",  # a number
    r"(?:[/_+-]|[A-Z]?[a-z]{2,}+|[A-Z]{2,}+(?![a-z])|[A-Za-z0-9][0-9]*+(?![A-Za-z]))*+",  # words or a path
    r"(?:.*/)?(?i:[0-9a-f]{8}(?:-[0-9a-f]{4}){3}-[0-9a-f]{12})",  # a UUID
    r"sha(?:1|256|384|512)-.*",  # a Subresource Integrity hash
    r"(?:(?<=sha256:)|(?<=commit )|(?<=;base64,)).*",  # a prefixed digest, commit hash or data URI payload
    r"(?i:.*(?:example|placeholder|changeme|abcdefghij|0123456789).*)",  # a placeholder or an alphabet
)


def find_secrets(
    docs: DataFrame,
    text_column: str = "text",
    rules: Sequence[RegexRule | CharacterClass] = REGEX_RULES + CHARACTER_CLASSES,
    allow_list: Sequence[str] = ALLOW_LIST,
) -> DataFrame:
    """Add a ``secrets`` column with the ``kind``, ``start`` and ``end`` of every finding, in one full-text scan.

    Offsets are zero-based code point positions with exclusive ends. Findings are sorted by start, then by rule
    order; findings from different rules may overlap. Rule patterns must be compatible with both Python and RE2.

    Null or empty text has no findings. Rows are scanned independently, so duplicate rows get identical findings and
    empty input gives empty output. An existing ``secrets`` column is overwritten; other columns are preserved.
    """
    allow_regex = re.compile(
        "|".join(f"(?:{pattern})" for pattern in allow_list), re.ASCII
    )

    def scan_batch(texts: pa.Array) -> pa.Array:
        findings = [[] for _ in range(len(texts))]
        for rule_idx, rule in enumerate(rules):
            for row in pc.indices_nonzero(
                pc.match_substring_regex(texts, rule.pattern)
            ).to_pylist():
                findings[row] += [
                    (start, rule_idx, end)
                    for start, end in rule.spans(texts[row].as_py(), allow_regex)
                ]
        labelled_spans = [
            [(rules[rule_idx].kind, start, end) for start, rule_idx, end in sorted(row)]
            for row in findings
        ]
        return pa.array(labelled_spans, _SECRET_SPANS_TYPE)

    secrets_udf = make_text_udf(
        scan_batch,
        "array<struct<kind: string, start: bigint, end: bigint>>",
        run_bytes=2**23,
    )
    return docs.withColumn("secrets", secrets_udf(column(text_column).cast("string")))


def window_entropies(text: str, window: int) -> Iterator[float]:
    """Yield the Shannon entropy, in bits per character, of each sliding window of ``window`` characters.

    The entropy is ``log2(window) - sum(n * log2(n)) / window`` over the character counts ``n``. Each step updates
    two counts, so it is O(1) in the window size. The sum uses fixed-point arithmetic to avoid floating-point drift.
    """
    scale = 2**40
    terms = [
        round(count * math.log2(count or 1) * scale) for count in range(window + 1)
    ]
    counts, log_sum = Counter(), 0
    for pos, char_in in enumerate(text):
        if pos >= window:
            char_out = text[pos - window]
            counts[char_out] -= 1
            log_sum -= terms[counts[char_out] + 1] - terms[counts[char_out]]
        log_sum += terms[counts[char_in] + 1] - terms[counts[char_in]]
        counts[char_in] += 1
        if pos >= window - 1:
            yield math.log2(window) - log_sum / (scale * window)
