"""Surrogate keys: lower-case hex MD5 over the text of one or more columns."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text that stands in for a NULL part of a composite key, so that a missing
# part still hashes to a stable, recognisable value.
NULL_KEY_TOKEN = "_dbt_utils_surrogate_key_null_"


def _as_text(c: Column | str) -> Column:
    c = F.col(c) if isinstance(c, str) else c
    return c.cast("string")


def surrogate_key(*cols: Column | str) -> Column:
    """MD5 hex of the inputs.

    A single column hashes its own UTF-8 text (NULL stays NULL). Several columns
    are joined with '-' after replacing NULL with ``NULL_KEY_TOKEN``. Dates are
    rendered as yyyy-MM-dd. Do not build keys from doubles: their text form is
    engine-specific.
    """
    if len(cols) == 1:
        return F.md5(_as_text(cols[0]))
    parts = [F.coalesce(_as_text(c), F.lit(NULL_KEY_TOKEN)) for c in cols]
    return F.md5(F.concat_ws("-", *parts))


def packed_key(key: Column | str) -> Column:
    """A surrogate key in its 16 bytes instead of 32 characters, to group and shuffle by."""
    return F.unhex(key)


def unpacked_key(packed: Column | str) -> Column:
    """The surrogate key of ``packed_key``."""
    return F.lower(F.hex(packed))
