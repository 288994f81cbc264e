"""Document fingerprinting by winnowing, as column expressions that need no shuffle.

See Schleimer, Wilkerson and Aiken, Winnowing: Local Algorithms for Document Fingerprinting, 2003.
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from paychron.functions.expressions import let
from paychron.llm.frames import extract_words

GRAM_SIZE = 4
WINDOW = 10

# Thai, Lao, kana and Han are written without spaces, so each of their characters is a token.
_UNSPACED_SCRIPT_RANGES = r"\x{0E00}-\x{0EFF}\x{3040}-\x{9FFF}"
TOKEN_PATTERN = rf"[^\x00-\x2F\x3A-\x60\x7B-\x7F{_UNSPACED_SCRIPT_RANGES}]+|[{_UNSPACED_SCRIPT_RANGES}]"


def fingerprint(text: Column, k: int = GRAM_SIZE, window: int = WINDOW) -> Column:
    """Return the `position` (zero-based, in tokens) and `hash` of each selected k-gram, in order.

    Tokens are lowercased words; whitespace and ASCII punctuation are ignored. The minimum of every
    `window` consecutive k-gram hashes is selected, taking the rightmost on ties. Two texts that
    share k + window - 1 consecutive tokens are guaranteed to share a selected hash in that span.

    A text with fewer than `k` tokens is one k-gram, and one with fewer than `window` k-grams is one
    window. A text that is null or has no tokens has an empty fingerprint.
    """
    token_hashes = F.transform(
        extract_words(F.lower(text), TOKEN_PATTERN), lambda token: F.xxhash64(token)
    )
    return winnow(let(token_hashes, lambda hashes: rolling_hashes(hashes, k)), window)


def rolling_hashes(tokens: Column, k: int) -> Column:
    """Return the cyclic polynomial rolling hash (Buzhash) of every `k` consecutive longs."""

    def compute_hash(start: Column) -> Column:
        return F.aggregate(
            F.sequence(start, F.least(start + k, F.size(tokens)) - 1),
            F.lit(0).cast("long"),
            lambda acc, index: _rotate_left(acc, 1).bitwiseXOR(F.get(tokens, index)),
        )

    def append_next_hash(hashes: Column, start: Column) -> Column:
        outgoing = F.get(tokens, start - 1)
        incoming = F.get(tokens, start + (k - 1))
        partial_hash = _rotate_left(F.element_at(hashes, -1), 1).bitwiseXOR(
            _rotate_left(outgoing, k)
        )
        return F.array_append(hashes, partial_hash.bitwiseXOR(incoming))

    return _slide(F.size(tokens), k, compute_hash, append_next_hash, stride=16)


def winnow(hashes: Column, window: int) -> Column:
    """Return the position and hash of each window's rightmost minimum, deduplicated by position."""

    def select_minima(values: Column) -> Column:
        def is_at_most(index: Column, other_index: Column) -> Column:
            return F.get(values, index) <= F.get(values, other_index)

        def find_min_index(start: Column) -> Column:
            indices = F.sequence(start, start + (window - 1))
            return F.aggregate(
                indices,
                start,
                lambda acc, i: F.when(is_at_most(i, acc), i).otherwise(acc),
            )

        def advance_window(selected: Column, start: Column) -> Column:
            min_index = F.element_at(selected, -1)
            incoming = start + (window - 1)
            return (
                F.when(
                    is_at_most(incoming, min_index), F.array_append(selected, incoming)
                )
                .when(
                    min_index < start, F.array_append(selected, find_min_index(start))
                )
                .otherwise(selected)
            )

        def build_entry(index: Column) -> Column:
            return F.struct(index.alias("position"), F.get(values, index).alias("hash"))

        min_indices = _slide(
            F.size(values), window, find_min_index, advance_window, stride=96
        )
        return F.transform(F.array_distinct(min_indices), build_entry)

    return let(hashes, select_minima)


def likeness(left: Column, right: Column) -> Column:
    """Return the Jaccard similarity of two fingerprints' hashes, or 1.0 if both are empty."""
    intersection_size = F.size(F.array_intersect(left["hash"], right["hash"]))
    union_size = F.size(F.array_union(left["hash"], right["hash"]))
    return F.coalesce(F.try_divide(intersection_size, union_size), F.lit(1.0))


def matches(left: Column, right: Column) -> Column:
    """Return each shared hash's `position` in `left` and first position in `right` (`other`)."""
    steps = F.lit([2**power for power in reversed(range(30))])

    def find_matches(sorted_right: Column) -> Column:
        def match_entry(entry: Column) -> Column:
            def bisect(lower_bound: Column, step: Column) -> Column:
                is_smaller = (
                    F.get(sorted_right, lower_bound + step - 1)["hash"] < entry["hash"]
                )
                return F.when(is_smaller, lower_bound + step).otherwise(lower_bound)

            def get_match_position(index: Column) -> Column:
                candidate = F.get(sorted_right, index)
                return F.when(candidate["hash"] == entry["hash"], candidate["position"])

            right_position = F.aggregate(steps, F.lit(0), bisect, get_match_position)
            return F.struct(
                entry["position"].alias("position"), right_position.alias("other")
            )

        return F.filter(
            F.transform(left, match_entry), lambda match: match["other"].isNotNull()
        )

    def to_sort_key(entry: Column) -> Column:
        return F.struct(
            entry["hash"].alias("hash"), entry["position"].alias("position")
        )

    return let(F.sort_array(F.transform(right, to_sort_key)), find_matches)


def format_fingerprint(entries: Column) -> Column:
    """Format a fingerprint as space-separated `position:hash` items with hexadecimal hashes."""
    items = F.transform(
        entries, lambda e: F.concat_ws(":", e["position"], F.hex(e["hash"]))
    )
    return F.array_join(items, " ")


def _slide(
    length: Column,
    width: int,
    initialize: Callable[[Column], Column],
    step: Callable[[Column, Column], Column],
    stride: int,
) -> Column:
    """Slide a window over `length` items, calling `step` to extend the results at each new start.

    Appending copies the array, so the accumulator restarts via `initialize` every `stride` windows.
    Do not use `slice` on a whole text here, since each call copies the entire array.
    """
    last_start = F.greatest(length - width, F.lit(0))

    def process_chunk(start: Column) -> Column:
        next_starts = F.when(
            start < last_start,
            F.sequence(start + 1, F.least(start + (stride - 1), last_start)),
        )
        return F.aggregate(
            next_starts.otherwise(F.array()), F.array(initialize(start)), step
        )

    chunk_starts = F.when(
        length > 0, F.sequence(F.lit(0), last_start, F.lit(stride))
    ).otherwise(F.array())
    return F.flatten(F.transform(chunk_starts, process_chunk))


def _rotate_left(value: Column, bits: int) -> Column:
    return F.shiftleft(value, bits).bitwiseOR(F.shiftrightunsigned(value, 64 - bits))
