"""String and array column expressions shared by several operators."""

from collections.abc import Callable
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array,
    call_function,
    ceil,
    coalesce,
    col,
    get,
    length,
    lit,
    log2,
    lower,
    octet_length,
    regexp_count,
    regexp_extract_all,
    sequence,
    size,
    struct,
    transform,
    translate,
    when,
    xxhash64,
)

# In Java regexes, whitespace is the space character and 0x09 to 0x0D.
WORD = r"\S+"


def text_or_empty() -> Column:
    """Return the `text` column with nulls replaced by the empty string."""
    return coalesce(col("text"), lit(""))


def extract_matches(text: Column, pattern: str, group: int = 0) -> Column:
    return regexp_extract_all(text, lit(pattern), group)


def count_matches(text: Column, pattern: str) -> Column:
    return regexp_count(text, lit(pattern)).cast("long")


def ascii_lower(text: Column) -> Column:
    """Lowercase only A-Z. Pure ASCII text uses `lower`, which is equivalent and much faster."""
    is_ascii = octet_length(text) == length(text)
    return when(is_ascii, lower(text)).otherwise(
        translate(text, ascii_uppercase, ascii_lowercase)
    )


def named_struct(**fields: Column) -> Column:
    return struct(*(value.alias(name) for name, value in fields.items()))


def document_key() -> Column:
    """Return a composite key that distinguishes documents even when ids are duplicated or null.

    The key is cast to the type it would have in a stored table, since a cast in a join would cause an extra shuffle.
    """
    return named_struct(doc_id=col("doc_id"), text_hash=xxhash64("text")).cast(
        "struct<doc_id:long,text_hash:long>"
    )


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` once. Inlined in an array lambda, it would be evaluated per element."""
    return transform(array(value), lambda bound: body(bound))[0]


def indices(count: Column) -> Column:
    """Return the array 0 to `count` - 1, or an empty array if `count` is not positive."""
    return when(count > 0, sequence(lit(0), count.cast("int") - 1)).otherwise(
        array().cast("array<int>")
    )


def array_sum(
    values: Column, func: Callable[[Column], Column], data_type: str = "long"
) -> Column:
    return aggregate(values, lit(0).cast(data_type), lambda acc, x: acc + func(x))


def prefix_sums(values: Column) -> Column:
    """Compute an integer array's prefix sums with a Hillis-Steele scan. Appending one at a time would be quadratic."""

    def add_shifted(sums: Column, exponent: Column) -> Column:
        stride = call_function("shiftleft", lit(1), exponent)
        return transform(sums, lambda x, i: x + coalesce(get(sums, i - stride), lit(0)))

    return let(
        values,
        lambda arr: aggregate(indices(ceil(log2(size(arr) + 1))), arr, add_shifted),
    )
