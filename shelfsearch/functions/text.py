"""Text column expressions: the product sentence, and text normalisation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from shelfsearch.spec import RENDER_ATTRIBUTES

# Labels placed before the three numbers of a rendered sentence.
PRICE_LABEL = ", price: "
STORE_LABEL = ", store number: "
PRODUCT_LABEL = ", product id: "

# Unicode white space: what trimming and collapsing treat as a space. Java's
# regex \s is ASCII-only, so the class is spelled out (Zs, line and paragraph
# separators, and the C0 spacing controls).
UNICODE_SPACE = (
    "\\u0009-\\u000D\\u0020\\u0085\\u00A0\\u1680\\u2000-\\u200A"
    "\\u2028\\u2029\\u202F\\u205F\\u3000"
)


def labelled(label: str, value: Column) -> Column:
    """The label followed by the number as text; a null number leaves the label alone."""
    return F.concat(F.lit(label), F.coalesce(value.cast("string"), F.lit("")))


def render_sentence(attributes: list[str] | None = None) -> Column:
    """One title-cased sentence naming the attributes, price, store and product.

    Parts are joined by single spaces with null attributes skipped, so a space
    comes before each label's comma. ``initcap`` splits on the space character
    only and lower-cases the rest of each word. A float price prints as the
    shortest decimal of the 32-bit value (71.13, 20.0).
    """
    attrs = attributes or RENDER_ATTRIBUTES
    parts = [F.col(a) for a in attrs] + [
        labelled(PRICE_LABEL, F.col("price")),
        labelled(STORE_LABEL, F.col("store_id")),
        labelled(PRODUCT_LABEL, F.col("product_id")),
    ]
    return F.initcap(F.concat_ws(" ", *parts))


def trim_unicode(c: Column) -> Column:
    """Strip Unicode white space at both ends."""
    return F.regexp_replace(c, f"^[{UNICODE_SPACE}]+|[{UNICODE_SPACE}]+$", "")


def normalise_text(c: Column) -> Column:
    """Trim Unicode white space, collapse inner runs to one space, lower-case."""
    collapsed = F.regexp_replace(trim_unicode(c), f"[{UNICODE_SPACE}]+", " ")
    return F.lower(collapsed)


def normalise_tag(c: Column) -> Column:
    """Trim Unicode white space at both ends and lower-case."""
    return F.lower(trim_unicode(c))
