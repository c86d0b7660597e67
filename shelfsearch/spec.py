"""Record spec for product events, and the message envelope.

One spec drives the reader schema, the validation rules and the synthetic
generator, so the three cannot drift apart.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T


@dataclass(frozen=True)
class FieldSpec:
    """One record field: its Spark type and its contract (bounds or allowed values)."""

    name: str
    kind: str  # "int", "price" or "string"
    low: float | None = None
    high: float | None = None
    values: tuple[str, ...] = ()

    @property
    def spark_type(self) -> T.DataType:
        return {"int": T.IntegerType(), "price": T.FloatType(), "string": T.StringType()}[self.kind]


@dataclass(frozen=True)
class RecordSpec:
    fields: tuple[FieldSpec, ...]
    loose: dict = field(default_factory=dict)

    @property
    def names(self) -> list[str]:
        return [f.name for f in self.fields]

    def field(self, name: str) -> FieldSpec:
        for f in self.fields:
            if f.name == name:
                return f
        raise KeyError(name)

    def schema(self, price_type: T.DataType | None = None) -> T.StructType:
        out = []
        for f in self.fields:
            t = price_type if (f.kind == "price" and price_type is not None) else f.spark_type
            out.append(T.StructField(f.name, t, True))
        return T.StructType(out)


# Allowed values of the product record contract, in listed order (the order
# matters: generators pick the zero-based item of these lists).
SIZES = ("petite", "small", "medium", "large", "extra large")
AGE_GROUPS = ("adult", "child", "infant")
GENDERS = ("male", "female")
SEASONS = ("spring", "summer", "fall", "winter")
FASHION_TYPES = ("core", "casual", "business casual", "fashion", "formal")
BRAND_NAMES = (
    "Norvale", "Quillfen", "Brastow", "Ostrava Line", "Kelmira", "Vantrel",
    "Duskmoor", "Pellago", "Sarnwick", "Ilvento", "Carrow & Finch", "Tesselby",
)
BASE_COLORS = ("black", "white", "pink", "red", "green", "blue", "purple")
ARTICLE_TYPES = (
    "shorts", "pants", "shirt", "socks", "shoes", "belt", "jacket", "sweater",
    "gloves", "sandals", "boots", "hat",
)

# Reader order of the 12 product fields with their inclusive contract bounds.
PRODUCT_SPEC = RecordSpec(
    fields=(
        FieldSpec("store_id", "int", 1, 50),
        FieldSpec("product_id", "int", 140764, 750233),
        FieldSpec("count", "int", 1, 25),
        FieldSpec("price", "price", 10.00, 95.00),
        FieldSpec("size", "string", values=SIZES),
        FieldSpec("ageGroup", "string", values=AGE_GROUPS),
        FieldSpec("gender", "string", values=GENDERS),
        FieldSpec("season", "string", values=SEASONS),
        FieldSpec("fashionType", "string", values=FASHION_TYPES),
        FieldSpec("brandName", "string", values=BRAND_NAMES),
        FieldSpec("baseColor", "string", values=BASE_COLORS),
        FieldSpec("articleType", "string", values=ARTICLE_TYPES),
    ),
    # The looser producer profile: numeric ranges that break the contract.
    loose={"store_id": (0, 49), "product_id": (0, 999998), "count": (1, 20), "price": (0.00, 100.00)},
)

PRODUCT_FIELDS = PRODUCT_SPEC.names
STRING_FIELDS = [f.name for f in PRODUCT_SPEC.fields if f.kind == "string"]

# Order in which rendered sentences name the attributes (count is not used).
RENDER_ATTRIBUTES = ["size", "ageGroup", "gender", "season", "fashionType", "brandName", "baseColor", "articleType"]

# The schema of a Kafka topic read by Spark; archives of topics keep the same columns.
ENVELOPE_SCHEMA = T.StructType([
    T.StructField("key", T.BinaryType(), True),
    T.StructField("value", T.BinaryType(), True),
    T.StructField("topic", T.StringType(), True),
    T.StructField("partition", T.IntegerType(), True),
    T.StructField("offset", T.LongType(), True),
    T.StructField("timestamp", T.TimestampType(), True),
    T.StructField("timestampType", T.IntegerType(), True),
])
ENVELOPE_COLUMNS = [f.name for f in ENVELOPE_SCHEMA.fields]
POSITION = ["topic", "partition", "offset"]

PRODUCT_TOPIC = "product_events"
UPDATES_TOPIC = "product-updates"
DEFAULT_MODEL_ID = "hash-embed-64"
DEFAULT_DIM = 64
