"""Bill digests: MD5 / SHA-256 chosen by order-id parity, and iterated MD5."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tablecraft.functions.columns import col_of, integer_text_is_even


def hash_type(order_id: Column | str) -> Column:
    """'md5' for an even integer order id, otherwise 'sha256'."""
    return F.when(integer_text_is_even(order_id), F.lit("md5")).otherwise(F.lit("sha256"))


def bill_digest(order_id: Column | str, bill: Column | str, strip_zeros: bool = False) -> Column:
    """MD5 of the bill for even order ids, SHA-256 for the rest; lower-case full-width hex.

    ``strip_zeros`` drops leading zeros, as a digest printed through a big
    integer would show them.
    """
    b = col_of(bill)
    digest = F.when(integer_text_is_even(order_id), F.md5(b)).otherwise(F.sha2(b, 256))
    digest = F.when(b.isNotNull(), digest)
    return _strip(digest) if strip_zeros else digest


def capital_a_count(bill: Column | str) -> Column:
    """Number of 'A' (U+0041) characters."""
    b = col_of(bill)
    return F.length(b) - F.length(F.replace(b, F.lit("A"), F.lit("")))


def iterated_md5(bill: Column | str, rounds: Column) -> Column:
    """MD5 of the bill, then MD5 of the previous hex digest, ``rounds`` times in all."""
    b = col_of(bill)
    return F.aggregate(
        F.array_repeat(F.lit(0), F.greatest(rounds, F.lit(1)) - 1),
        F.md5(b),
        lambda acc, _x: F.md5(acc),
    )


def bill_digest_iterated(order_id: Column | str, bill: Column | str) -> Column:
    """Even ids: MD5 applied max(1, count of 'A') times; odd ids: one SHA-256."""
    b = col_of(bill)
    rounds = F.greatest(capital_a_count(b), F.lit(1))
    digest = F.when(integer_text_is_even(order_id), iterated_md5(b, rounds)).otherwise(F.sha2(b, 256))
    return F.when(b.isNotNull(), digest)


def _strip(c: Column) -> Column:
    stripped = F.regexp_replace(c, r"^0+", "")
    return F.when(stripped == "", F.lit("0")).otherwise(stripped)
