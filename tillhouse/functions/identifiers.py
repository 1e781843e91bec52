"""Column expressions for uids, sale numbers and barcodes."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    concat_ws,
    lit,
    lpad,
    md5,
    pmod,
    regexp_like,
    regexp_replace,
    substr,
    substring,
)

SALE_NUMBER_PREFIX = "SALE-"

# EAN-13 weights for the twelve digits that precede the check digit.
BARCODE_WEIGHTS = (1, 3, 1, 3, 1, 3, 1, 3, 1, 3, 1, 3)


def stable_uid(namespace: str, *key_cols: Column | str) -> Column:
    """Derive a deterministic UUID string from the namespace and key, so it is stable on retries.

    The result is marked as UUID version 8, so it never collides with the random (version 4) uids
    generated by the branch databases.
    """
    digest = md5(concat_ws(":", lit(namespace), *key_cols))
    return regexp_replace(
        digest, "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "$1-$2-8$3-a$4-$5"
    )


def sale_number(sale_id: Column | str) -> Column:
    """Return the human-readable sale number. It is not unique across branches, so is not a key."""
    return concat(lit(SALE_NUMBER_PREFIX), sale_id)


def parse_sale_number(number: Column | str) -> Column:
    """Extract the sale id from a sale number; the inverse of ``sale_number``."""
    return substr(number, lit(len(SALE_NUMBER_PREFIX) + 1)).cast("bigint")


def has_barcode_shape(sku: Column | str) -> Column:
    """Check whether the SKU consists of exactly 13 ASCII digits."""
    return regexp_like(sku, lit(r"\A[0-9]{13}\z"))


def barcode_check_digit(digits: Column | str) -> Column:
    """Compute the EAN-13 check digit from the first twelve characters of ``digits``."""
    weighted_sum = sum(
        substring(digits, position, 1).try_cast("int") * weight
        for position, weight in enumerate(BARCODE_WEIGHTS, start=1)
    )
    return pmod(-weighted_sum, lit(10))


def barcode(number: Column) -> Column:
    """Build a valid EAN-13 barcode from a number with at most twelve digits."""
    digits = lpad(number.cast("string"), len(BARCODE_WEIGHTS), "0")
    return concat(digits, barcode_check_digit(digits))
