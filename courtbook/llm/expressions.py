"""Column expressions shared by the operators. All of them run inside the JVM."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass it to ``func``, avoiding re-evaluation per array element."""
    return F.transform(F.array(value), func)[0]


def text_key(text: Column | str) -> Column:
    """Return a 16-byte content hash of the text, or null if the text is null."""
    return F.substring(F.unhex(F.sha2(text, 256)), 1, 16)


def words(text: Column | str) -> Column:
    """Split text into words on ASCII whitespace. Null text yields an empty array."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+"), "")


def shingles(
    text: Column | str, size: int, encode: Callable[[Column], Column]
) -> Column:
    """Apply ``encode`` to each shingle of ``size`` words and return the distinct values.

    Case and punctuation are ignored. A text with fewer words yields one shingle, and a text with no
    letters or digits yields none.
    """

    def build_shingles(tokens: Column) -> Column:
        num_shingles = F.greatest(F.size(tokens) - size + 1, F.lit(1))
        return F.transform(
            F.slice(tokens, 1, num_shingles),
            lambda _, i: encode(F.slice(tokens, i + 1, size)),
        )

    raw_tokens = F.split(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{M}\p{N}]+")
    return F.array_distinct(bind(F.array_remove(raw_tokens, ""), build_shingles))


def count_at_most(sorted_array: Column, value: Column) -> Column:
    """Count the elements of an ascending array that are at most ``value``, using binary search."""

    def search_step(count: Column, bit: Column) -> Column:
        candidate = count + F.call_function("shiftleft", F.lit(1), bit)
        return F.when(F.get(sorted_array, candidate - 1) <= value, candidate).otherwise(
            count
        )

    highest_bit = F.ceil(F.log2(F.size(sorted_array) + 1)).cast("int")
    return F.aggregate(F.sequence(highest_bit, F.lit(0)), F.lit(0), search_step)


def uniform(*seeds: Column) -> Column:
    """Return a pseudorandom number in the open interval (0, 1), determined only by ``seeds``."""
    return (F.shiftrightunsigned(F.xxhash64(*seeds), 12) + 0.5) / float(1 << 52)
