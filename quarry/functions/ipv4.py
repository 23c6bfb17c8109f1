"""IPv4 arithmetic on dotted-quad strings, as 32-bit values held in BIGINT columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_QUAD = "^([0-9]{1,3})\\.([0-9]{1,3})\\.([0-9]{1,3})\\.([0-9]{1,3})\\z"
_SLASH = "^/([0-9]{1,2})\\z"
FULL = 0xFFFFFFFF


def quad_to_long(c: Column) -> Column:
    """The 32-bit value of a dotted quad of four numbers 0-255, else NULL (one regex test and
    one split per value)."""
    parts = F.split(c, "\\.")
    octets = [F.get(parts, i).try_cast("long") for i in range(4)]
    in_range = octets[0] <= 255
    for o in octets[1:]:
        in_range = in_range & (o <= 255)
    value = octets[0] * 16777216 + octets[1] * 65536 + octets[2] * 256 + octets[3]
    return F.when(c.rlike(_QUAD) & in_range, value)


def mask_to_prefix(c: Column) -> Column:
    """Prefix length of a netmask written as a dotted quad of leading ones, or as '/N' (0-32)."""
    as_long = quad_to_long(c)
    inverted = F.bitwise_not(as_long).bitwiseAND(F.lit(FULL))
    contiguous = inverted.bitwiseAND(inverted + 1) == 0
    from_quad = F.when(as_long.isNotNull() & contiguous, 32 - F.bit_count(inverted))
    slash = F.regexp_extract(c, _SLASH, 1)
    from_slash = F.when(c.rlike(_SLASH) & (slash.try_cast("int") <= 32), slash.try_cast("int"))
    return F.coalesce(from_quad, from_slash).cast("int")


def prefix_mask(prefix: Column) -> Column:
    """The netmask of a prefix length as a 32-bit value (0 for /0)."""
    return F.lit(FULL + 1) - F.pow(F.lit(2), 32 - prefix).cast("long")


def network_of(address: Column, prefix: Column) -> Column:
    """The address with its host bits cleared."""
    return address.bitwiseAND(prefix_mask(prefix))


def long_to_quad(c: Column) -> Column:
    """Dotted-quad text of a 32-bit value."""
    return F.concat_ws(".", *[F.shiftright(c, s).bitwiseAND(F.lit(255)).cast("string")
                              for s in (24, 16, 8, 0)])
