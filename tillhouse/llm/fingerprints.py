"""Document fingerprints that add up: a homomorphic multiset hash of paragraphs, in built-in functions only.

Each paragraph is hashed to a vector of 64 lanes, and a fingerprint is the sum of these vectors modulo 2**32 in
every lane (the lattice hash of Bellare and Micciancio, "A New Paradigm for Collision-Free Hashing", 1997). So
the order of paragraphs does not matter, their number does, and inserting or deleting one is a single addition or
subtraction that needs nothing else of the document.

A paragraph's lanes are signed 16-bit numbers, so that sums wrap around only after tens of thousands of equal
paragraphs. That makes a fingerprint a random projection of the paragraph counts too, from which :func:`likeness`
estimates how much two documents have in common. It guards against accidents, not against an adversary.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_join,
    array_remove,
    array_repeat,
    coalesce,
    concat,
    concat_ws,
    greatest,
    least,
    lit,
    lpad,
    sha2,
    shiftleft,
    shiftright,
    split,
    sqrt,
    substr,
    substring_index,
    transform,
    try_divide,
    unhex,
    when,
    xxhash64,
    zip_with,
)

from tillhouse.llm.rows import quoted_col

LANES = 64
LANE_BITS = 32
PARAGRAPH_BITS = 16


def split_paragraphs(text: Column) -> Column:
    """The non-empty pieces between line feeds, exactly as written. A null text has none."""
    return array_remove(split(coalesce(text, lit("")), "\n"), "")


def _wrap_lane(lane: Column) -> Column:
    return lane.bitwiseAND((1 << LANE_BITS) - 1)


def _accumulate(start: Column, items: Column, sign: int) -> Column:
    def add_item(lanes: Column, digest: Column) -> Column:
        return transform(
            lanes,
            lambda lane, index: lane
            + sign * shiftright(xxhash64(digest, index), 64 - PARAGRAPH_BITS),
        )

    present = array_compact(coalesce(items, array()))
    digests = transform(present, lambda item: unhex(sha2(item, 256)))
    return transform(aggregate(digests, start, add_item), _wrap_lane)


def insert(fingerprint: Column, added: Column) -> Column:
    """The fingerprint after inserting an array of paragraphs anywhere. Nulls insert nothing."""
    return _accumulate(fingerprint, added, 1)


def delete(fingerprint: Column, removed: Column) -> Column:
    """The fingerprint after deleting an array of paragraphs. Nulls delete nothing."""
    return _accumulate(fingerprint, removed, -1)


def compute_fingerprint(text: Column) -> Column:
    """The ``array<bigint>`` of a whole text. One without paragraphs, such as a null text, is all zeros."""
    return insert(array_repeat(lit(0).cast("long"), LANES), split_paragraphs(text))


def combine_fingerprints(fingerprint: Column, other: Column) -> Column:
    """The fingerprint of the paragraphs of both."""
    return zip_with(
        fingerprint, other, lambda lane, other_lane: _wrap_lane(lane + other_lane)
    )


def aggregate_fingerprints(fingerprint: Column) -> Column:
    """An aggregate: the fingerprint of all paragraphs of a group, however they are spread over its rows."""
    totals = (
        coalesce(F.sum(fingerprint[lane].cast("decimal(28,0)")), lit(0))
        for lane in range(LANES)
    )
    return array(*((total % (1 << LANE_BITS)).cast("long") for total in totals))


def to_hex(fingerprint: Column) -> Column:
    return array_join(
        transform(fingerprint, lambda lane: lpad(F.hex(lane), LANE_BITS // 4, "0")), ""
    )


def estimate_cosine_similarity(fingerprint: Column, other: Column) -> Column:
    """From 0 to 1: the cosine of two texts' paragraph counts, estimated to about 1/8. Equal ones give exactly 1."""

    def signed(lane: Column) -> Column:
        return shiftright(shiftleft(lane, 64 - LANE_BITS), 64 - LANE_BITS).cast(
            "double"
        )

    def dot(left: Column, right: Column) -> Column:
        products = zip_with(left, right, lambda one, two: signed(one) * signed(two))
        return aggregate(products, lit(0.0), lambda total, product: total + product)

    cosine = try_divide(
        dot(fingerprint, other), sqrt(dot(fingerprint, fingerprint) * dot(other, other))
    )
    return when(fingerprint == other, 1.0).otherwise(
        least(greatest(cosine, lit(0.0)), lit(1.0))
    )


def with_fingerprints(documents: DataFrame, text_column: str = "text") -> DataFrame:
    """Add each row's ``fingerprint``, replacing any column of that name. Needs no shuffle and no id."""
    return documents.withColumn(
        "fingerprint", compute_fingerprint(quoted_col(text_column))
    )


def update_fingerprint_suffix(
    fingerprint: Column, text: Column, kept_characters: Column, ending: Column
) -> Column:
    """Update the fingerprint of ``text`` for keeping only its first characters and appending ``ending``.

    Only the paragraphs from the cut onwards are hashed.
    """
    text = coalesce(text, lit(""))
    cut_paragraph = substring_index(F.left(text, kept_characters), "\n", -1)
    old = split_paragraphs(concat(cut_paragraph, substr(text, kept_characters + 1)))
    return insert(
        delete(fingerprint, old), split_paragraphs(concat_ws("", cut_paragraph, ending))
    )
