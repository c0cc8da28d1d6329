"""The nine cleaners: raw table in, cleaned table out.

Cleaning types the data and flags anomalies; it never repairs them silently.
Each cleaner keeps every raw row (except where the table's grain says
otherwise: reviews keep one per order, geolocation one per ZIP prefix) and
passes unknown extra columns through.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import FractionalType, StringType, StructField, StructType

from emporium.functions.money import nan_to_null, to_money
from emporium.functions.text import fold_text, pad_zip
from emporium.functions.times import strict_timestamp
from emporium.operators.stats import group_medians, group_mode
from emporium.schemas import ORDER_TIMES, RAW_TABLES
from emporium.sources.tables import MissingInputError

# Latitude and longitude box of the country the marketplace serves.
LAT_RANGE = (-33.8, 5.3)
LNG_RANGE = (-73.9, -34.8)

# Category names the source translation table lacks, with their translations.
FIXED_TRANSLATIONS = [
    ("pc_gamer", "pc_gamer"),
    ("portateis_cozinha_e_preparadores_de_alimentos", "portable_kitchen_and_food_preparers"),
    ("unknown", "unknown"),
]


def _zip_text(df: DataFrame, name: str):
    dtype = df.schema[name].dataType
    col = F.col(name)
    if isinstance(dtype, FractionalType):
        col = nan_to_null(col).cast("long")
    return pad_zip(col)


def _doubles_without_nan(df: DataFrame) -> DataFrame:
    fixes = {f.name: nan_to_null(f.name) for f in df.schema.fields
             if isinstance(f.dataType, FractionalType) and f.dataType.typeName() in ("double", "float")}
    return df.withColumns(fixes) if fixes else df


def clean_customers(df: DataFrame) -> DataFrame:
    """ZIP prefix as five-character text; the city is left as it is."""
    return df.withColumn("customer_zip_code_prefix", _zip_text(df, "customer_zip_code_prefix"))


def clean_sellers(df: DataFrame) -> DataFrame:
    """ZIP prefix as five-character text and the city folded to plain ASCII."""
    return df.withColumns({
        "seller_zip_code_prefix": _zip_text(df, "seller_zip_code_prefix"),
        "seller_city": fold_text("seller_city"),
    })


def clean_orders(df: DataFrame) -> DataFrame:
    """Parse the five order times strictly and add three never-null flags."""
    parsed = df.withColumns({c: strict_timestamp(c, c) for c in ORDER_TIMES})
    approved, carrier, delivered = (F.col("order_approved_at"),
                                    F.col("order_delivered_carrier_date"),
                                    F.col("order_delivered_customer_date"))
    return parsed.withColumns({
        "flag_carrier_before_approval": F.coalesce(carrier < approved, F.lit(False)),
        "flag_delivery_before_carrier": F.coalesce(delivered < carrier, F.lit(False)),
        "flag_delivered_missing_date": F.coalesce(
            (F.col("order_status") == "delivered")
            & (approved.isNull() | carrier.isNull() | delivered.isNull()), F.lit(False)),
    })


def clean_payments(df: DataFrame) -> DataFrame:
    """Type the payment and flag zero installments and orders missing payment 1.

    The per-order lowest sequence is a partial aggregate joined back on
    ``order_id``, so an order with very many payment rows is split by the
    adaptive skew-join instead of landing whole in one window task.
    """
    typed = df.withColumns({
        "payment_sequential": F.col("payment_sequential").cast("int"),
        "payment_installments": F.col("payment_installments").cast("int"),
        "payment_value": to_money("payment_value"),
    })
    lowest = typed.groupBy("order_id").agg(F.min("payment_sequential").alias("_lowest"))
    return (typed.join(lowest, "order_id", "left")
            .withColumns({
                "flag_zero_installments": F.coalesce(F.col("payment_installments") < 1, F.lit(False)),
                "flag_missing_first_payment": F.coalesce(F.col("_lowest") > 1, F.lit(False)),
            })
            .drop("_lowest")
            .select(*df.columns, "flag_zero_installments", "flag_missing_first_payment"))


def clean_order_items(df: DataFrame) -> DataFrame:
    """Parse the shipping limit strictly and type money as exact cents."""
    return df.withColumns({
        "order_item_id": F.col("order_item_id").cast("int"),
        "shipping_limit_date": strict_timestamp("shipping_limit_date", "shipping_limit_date"),
        "price": to_money("price"),
        "freight_value": to_money("freight_value"),
    })


def clean_reviews(df: DataFrame) -> DataFrame:
    """Keep each order's latest review, parse its dates and mark comments.

    The latest review has the greatest answer time, a null answer time counting
    as the latest; ties go to the greatest ``review_id``. The choice is a
    ``max_by`` aggregate per order, which combines partially on every task.
    """
    typed = df.withColumns({
        "review_score": nan_to_null(F.col("review_score")).cast("int")
        if isinstance(df.schema["review_score"].dataType, FractionalType)
        else F.col("review_score").cast("int"),
        "review_creation_date": strict_timestamp("review_creation_date", "review_creation_date"),
        "review_answer_timestamp": strict_timestamp("review_answer_timestamp",
                                                    "review_answer_timestamp"),
    })
    others = [c for c in typed.columns if c not in ("order_id", "review_answer_timestamp", "review_id")]
    rank = F.struct(F.col("review_answer_timestamp").isNull(), F.col("review_answer_timestamp"),
                    F.col("review_id"), *[F.col(c) for c in others])
    row = F.struct(*[F.col(c) for c in typed.columns if c != "order_id"])
    kept = typed.groupBy("order_id").agg(F.max_by(row, rank).alias("_kept"))
    flat = kept.select("order_id", "_kept.*").select(*df.columns)
    return flat.withColumn("has_comment", F.col("review_comment_title").isNotNull()
                           | F.col("review_comment_message").isNotNull())


def clean_products(df: DataFrame) -> DataFrame:
    """Fix the misspelled length columns, flag and null zero weights, name missing categories."""
    renamed = df.withColumnsRenamed({old: new for old, new in [
        ("product_name_lenght", "product_name_length"),
        ("product_description_lenght", "product_description_length")] if old in df.columns})
    renamed = _doubles_without_nan(renamed)
    zero = F.coalesce(F.col("product_weight_g") == 0, F.lit(False))
    return (renamed
            .withColumn("flag_zero_weight", zero)
            .withColumns({
                "product_weight_g": F.when(F.col("flag_zero_weight"), F.lit(None))
                .otherwise(F.col("product_weight_g")),
                "product_category_name": F.coalesce(F.col("product_category_name"), F.lit("unknown")),
            }))


def clean_geolocation(df: DataFrame) -> DataFrame:
    """One row per ZIP prefix: median in-box coordinates, modal folded city and state.

    Order matters: exact repeats are dropped first, so spellings that only
    become equal after folding each still weigh on the medians.
    """
    base = (_doubles_without_nan(df).dropDuplicates()
            .where(F.col("geolocation_lat").between(*LAT_RANGE)
                   & F.col("geolocation_lng").between(*LNG_RANGE))
            .withColumn("geolocation_zip_code_prefix", _zip_text(df, "geolocation_zip_code_prefix"))
            .where(F.col("geolocation_zip_code_prefix").isNotNull()))
    key, axes = ["geolocation_zip_code_prefix"], ["geolocation_lat", "geolocation_lng"]
    names = ["geolocation_city", "geolocation_state"]
    # Each spelling is folded once for a ZIP prefix, not once for every point.
    spelled = (base.groupBy(*key, *names).agg(F.count(F.lit(1)).alias("points"))
               .withColumn("geolocation_city", fold_text("geolocation_city")))
    fields = F.array(*(F.struct(F.lit(c).alias("field"), F.col(c).alias("value")) for c in names))
    modal = (group_mode(spelled.select(*key, "points", F.inline(fields)), [*key, "field"], "value", "value", "points")
             .groupBy(*key).agg(*(F.max(F.when(F.col("field") == c, F.col("value"))).alias(c) for c in names)))
    return group_medians(base, key, axes).join(modal, key, "left").select(*key, *axes, *names)


def clean_translation(df: DataFrame) -> DataFrame:
    """Add the fixed translations whose key is absent; cleaning twice changes nothing."""
    spark = df.sparkSession
    schema = StructType([StructField("product_category_name", StringType()),
                         StructField("product_category_name_english", StringType())])
    fixed = spark.createDataFrame(FIXED_TRANSLATIONS, schema)
    absent = fixed.join(df.select("product_category_name"), "product_category_name", "left_anti")
    extra = [c for c in df.columns if c not in schema.names]
    absent = absent.withColumns({c: F.lit(None).cast(df.schema[c].dataType) for c in extra})
    return df.unionByName(absent.select(*df.columns))


CLEANERS = {
    "customers": clean_customers,
    "orders": clean_orders,
    "order_items": clean_order_items,
    "order_payments": clean_payments,
    "order_reviews": clean_reviews,
    "products": clean_products,
    "sellers": clean_sellers,
    "geolocation": clean_geolocation,
    "translation": clean_translation,
}


def clean_tables(raw: Mapping[str, DataFrame], labels=None) -> dict[str, DataFrame]:
    """Apply the cleaners to a raw table set; a missing table fails before any work."""
    labels = list(labels) if labels is not None else list(CLEANERS)
    missing = [label for label in labels if label not in raw]
    if missing:
        raise MissingInputError(f"missing raw tables: {missing}")
    return {label: CLEANERS[label](raw[label]) for label in labels}


def read_clean_tables(spark: SparkSession, data_dir: str, labels=None) -> dict[str, DataFrame]:
    """Read the raw tables from ``data_dir`` and return their cleaned plans."""
    from emporium.sources.tables import read_raw_tables
    labels = list(labels) if labels is not None else list(CLEANERS)
    return clean_tables(read_raw_tables(spark, data_dir, labels), labels)


__all__ = ["CLEANERS", "FIXED_TRANSLATIONS", "RAW_TABLES", "clean_customers", "clean_geolocation",
           "clean_order_items", "clean_orders", "clean_payments", "clean_products",
           "clean_reviews", "clean_sellers", "clean_tables", "clean_translation",
           "read_clean_tables"]
