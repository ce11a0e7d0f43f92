"""Shipment sources: the typed shipment log and the legacy text export."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockwise.functions.numeric import is_number, non_negative_or_zero, number_from_text, positive
from stockwise.functions.text import is_blank, known_customer, utrim

SHIPMENT_COLUMNS = ("shipped_at", "barcode", "quantity", "customer_id")

# Roles of a shipment table: keywords in priority order, then a fallback position.
SHIPMENT_ROLES = (
    ("shipment_date", ("date", "ds", "日付", "出荷日"), 0),
    ("barcode", ("barcode", "バーコード", "code"), 1),
    ("quantity", ("quantity", "qty", "数量", "出荷数"), 2),
    ("customer", ("customer", "顧客", "client"), 3),
)
REQUIRED_ROLES = ("shipment_date", "barcode", "quantity")

# Text forms of dates accepted in the legacy export.
EXPORT_DATE_FORMATS = ("yyyy-MM-dd HH:mm:ss", "yyyy-MM-dd", "yyyy/MM/dd")


def load_db_shipments(shipment_rows: DataFrame) -> DataFrame:
    """Shipments as the database source returns them: dated rows with quantity > 0.

    Filters run on typed columns, so they are pushed into the Parquet scan
    and only the four business columns are read.
    """
    return (
        shipment_rows.where(F.col("shipped_at").isNotNull() & positive("quantity"))
        .select(*SHIPMENT_COLUMNS)
    )


def clean_shipments(shipment_rows: DataFrame) -> DataFrame:
    """The model layer's cleaning, which keeps bad quantities as 0.

    Undated and unkeyed (null or blank barcode) rows are dropped; null, NaN
    and negative quantities become 0; missing-customer tokens become null.
    """
    q = F.col("quantity")
    return (
        shipment_rows.where(F.col("shipped_at").isNotNull() & ~is_blank("barcode"))
        .select(
            "barcode",
            "shipped_at",
            F.when(is_number(q) & (q >= 0), q).otherwise(F.lit(0.0)).cast("double").alias("quantity"),
            known_customer("customer_id").alias("customer_id"),
        )
    )


def valid_shipments(shipment_rows: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Shipments that count as demand: dated, keyed and with quantity > 0.

    Returns ``product``, ``day`` (the date part of the shipment time) and
    ``qty`` plus any requested extra columns.  Repeats are kept: each row
    counts.
    """
    return (
        shipment_rows.where(
            F.col("shipped_at").isNotNull() & ~is_blank("barcode") & positive("quantity"))
        .select(
            F.col("barcode").alias("product"),
            F.to_date("shipped_at").alias("day"),
            F.col("quantity").cast("double").alias("qty"),
            *keep,
        )
    )


def resolve_column_roles(columns: list[str], roles=SHIPMENT_ROLES) -> list[tuple[str, str | None, str | None]]:
    """Map arbitrary headers to roles by keyword, falling back to position.

    For each role the first keyword that some lower-cased column name
    contains wins, and among those columns the first in table order.  If no
    keyword matches, the column at the role's position is used.  The
    customer role is dropped when it would reuse another role's column.
    Returns ``(role, column or None, "keyword" | "position" | None)``.
    """
    if not columns:
        raise ValueError("the table has no columns")
    lowered = [c.lower() for c in columns]
    out = []
    taken: set[str] = set()
    for role, keywords, position in roles:
        chosen, how = None, None
        for kw in keywords:
            hits = [c for c, low in zip(columns, lowered) if kw.lower() in low]
            if hits:
                chosen, how = hits[0], "keyword"
                break
        if chosen is None and position < len(columns):
            chosen, how = columns[position], "position"
        if role == "customer" and chosen in taken:
            chosen, how = None, None
        if chosen is not None:
            taken.add(chosen)
        out.append((role, chosen, how))
    return out


def column_roles_frame(spark, columns: list[str]) -> DataFrame:
    """The resolved roles as a small table (role, column_name, matched_by)."""
    rows = [(r, c, h) for r, c, h in resolve_column_roles(columns) if c is not None]
    return spark.createDataFrame(rows, "role string, column_name string, matched_by string")


def parse_export_timestamp(text) -> F.Column:
    """A timestamp from trimmed text in one of the accepted forms, else null."""
    t = utrim(text)
    parsed = [F.try_to_timestamp(t, F.lit(fmt)) for fmt in EXPORT_DATE_FORMATS]
    return F.coalesce(*parsed).cast("timestamp_ntz")


def typed_export(export: DataFrame) -> dict[str, F.Column]:
    """Columns that read the legacy text export: shipped_at, barcode, quantity as stored and customer_id.

    Column roles are resolved from the headers; a missing required role is
    an error that names it.  What cannot be read is null.
    """
    roles = {r: c for r, c, _ in resolve_column_roles(export.columns)}
    missing = [r for r in REQUIRED_ROLES if roles.get(r) is None]
    if missing:
        raise ValueError(f"shipment export lacks required columns: {', '.join(missing)}")
    qty = number_from_text(utrim(F.col(roles["quantity"]).cast("string")))
    customer = (known_customer(F.col(roles["customer"]).cast("string"))
                if roles.get("customer") else F.lit(None).cast("string"))
    return {"shipped_at": parse_export_timestamp(F.col(roles["shipment_date"]).cast("string")),
            "barcode": F.col(roles["barcode"]).cast("string"), "quantity": qty, "customer_id": customer}


def load_shipment_export(export: DataFrame) -> DataFrame:
    """Typed shipment rows from the legacy text export.

    Rows whose date does not parse are dropped; unreadable, NaN or negative
    quantities become 0.
    """
    typed = typed_export(export)
    typed["quantity"] = non_negative_or_zero(typed["quantity"])
    return export.select(*(column.alias(name) for name, column in typed.items())).where(F.col("shipped_at").isNotNull())
