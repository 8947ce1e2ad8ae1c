"""Column-type profiling of raw text exports: first match wins.

All columns are profiled in a single aggregation; only a handful of flags
per column reach the driver.

Rules, per column, in order:

1. no non-blank value: text;
2. the trimmed, lower-cased name is an override (``OVERRIDES``);
3. every non-blank value, trimmed and lower-cased, is a boolean word: boolean;
4. every non-blank value is a number: decimal(18,6) if any has '.', 'e' or
   'E', or any value is blank (a gap), else bigint;
5. some value holds '-', '/', ':' or 'T' and all parse as dates or
   timestamps: timestamp;
6. text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Column names whose type is fixed regardless of content.
TEXT_OVERRIDES = (
    "product_id",
    "product_category_name",
    "order_id",
    "customer_id",
    "customer_unique_id",
    "cust_uid",
    "seller_id",
    "payment_type",
    "customer_state",
    "seller_state",
)
BOOLEAN_OVERRIDES = ("is_heavy_bulky", "delivered_late", "late_flag", "ontime_flag", "is_delivered")
DECIMAL_OVERRIDES = ("n_items",)
OVERRIDES = {
    **{n: "text" for n in TEXT_OVERRIDES},
    **{n: "boolean" for n in BOOLEAN_OVERRIDES},
    **{n: "decimal(18,6)" for n in DECIMAL_OVERRIDES},
}

# Words read as booleans (compared trimmed and lower-cased).
BOOLEAN_WORDS = ("true", "false", "t", "f", "yes", "no", "y", "n", "0", "1")

NUMBER_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"
DATE_HINT_PATTERN = r"[-/:T]"
# Date and timestamp layouts, and how to write each in ISO order.
TIME = r"(?:[ T]([0-9]{2}:[0-9]{2}:[0-9]{2}(?:\.[0-9]{1,6})?))?$"
YEAR_FIRST = (r"^([0-9]{4})[-/]([0-9]{2})[-/]([0-9]{2})" + TIME, "$1-$2-$3 $4")
MONTH_FIRST = (r"^([0-9]{2})/([0-9]{2})/([0-9]{4})" + TIME, "$3-$1-$2 $4")
DAY_FIRST = (MONTH_FIRST[0], "$3-$2-$1 $4")

TYPE_TO_SPARK = {
    "text": "string",
    "boolean": "boolean",
    "bigint": "bigint",
    "decimal(18,6)": "decimal(18,6)",
    "timestamp": "timestamp_ntz",
}


def parse_timestamp(v: Column, day_first: bool = False) -> Column:
    """Wall-clock time of a date or timestamp; NULL if no layout fits.

    ``day_first`` says how to read dates such as 01/02/2018. No time zone takes
    part, so hours that a clock change skips stay as they are.
    """
    return F.coalesce(
        *[
            F.when(v.rlike(pattern), F.regexp_replace(v, pattern, iso).try_cast("timestamp_ntz"))
            for pattern, iso in (YEAR_FIRST, DAY_FIRST if day_first else MONTH_FIRST)
        ]
    )


def _profile(c: str) -> list[Column]:
    """Cheap per-column flags: counts, boolean words, numbers, date hints."""
    v = F.trim(F.col(c).cast("string"))
    blank = v.isNull() | (v == "")
    present = ~blank
    return [
        F.count_if(present).alias(f"{c}__present"),
        F.count_if(blank).alias(f"{c}__blank"),
        F.coalesce(F.bool_and(F.when(present, F.lower(v).isin(*BOOLEAN_WORDS))), F.lit(True)).alias(
            f"{c}__bool"
        ),
        F.coalesce(F.bool_and(F.when(present, v.rlike(NUMBER_PATTERN))), F.lit(True)).alias(f"{c}__num"),
        F.coalesce(F.bool_or(F.when(present, v.rlike(r"[.eE]"))), F.lit(False)).alias(f"{c}__frac"),
        F.coalesce(F.bool_or(F.when(present, v.rlike(DATE_HINT_PATTERN))), F.lit(False)).alias(f"{c}__hint"),
    ]


def _all_parse(c: str, day_first: bool) -> Column:
    v = F.trim(F.col(c).cast("string"))
    present = ~(v.isNull() | (v == ""))
    return F.coalesce(F.bool_and(F.when(present, parse_timestamp(v, day_first).isNotNull())), F.lit(True))


def _override(name: str, overrides: dict[str, str]) -> str | None:
    """The fixed type of a column; blanks around a header name may have become underscores."""
    key = name.strip().lower()
    return overrides.get(key, overrides.get(key.strip("_")))


def decide(name: str, p: dict, overrides: dict[str, str] = OVERRIDES) -> str:
    """Apply the first-match rules to one column's profile flags."""
    if p["present"] == 0:
        return "text"
    if fixed := _override(name, overrides):
        return fixed
    if p["bool"]:
        return "boolean"
    if p["num"]:
        return "decimal(18,6)" if (p["frac"] or p["blank"] > 0) else "bigint"
    if p["hint"] and p["date"]:
        return "timestamp"
    return "text"


def column_types(df: DataFrame, overrides: dict[str, str] = OVERRIDES) -> dict[str, str]:
    """Inferred type per column of ``df``, from all rows.

    Two aggregates: cheap flags for every column, then date parsing only for
    the columns that the earlier rules leave open and that show a date hint.
    """
    row = df.agg(*[e for c in df.columns for e in _profile(c)]).first().asDict()
    flags = {
        c: {k: row[f"{c}__{k}"] for k in ("present", "blank", "bool", "num", "frac", "hint")} for c in df.columns
    }
    candidates = [
        c
        for c, p in flags.items()
        if p["present"] and not _override(c, overrides) and not p["bool"] and not p["num"] and p["hint"]
    ]
    dates = df.agg(*[(_all_parse(c, False) | _all_parse(c, True)).alias(c) for c in candidates]).first().asDict() if candidates else {}
    return {c: decide(c, {**flags[c], "date": dates.get(c, False)}, overrides) for c in df.columns}


def infer_column_types(df: DataFrame, overrides: dict[str, str] = OVERRIDES) -> DataFrame:
    """One row per column: ``column_name`` and ``inferred_type``."""
    types = column_types(df, overrides)
    return df.sparkSession.createDataFrame(list(types.items()), "column_name string, inferred_type string")


def apply_types(df: DataFrame, types: dict[str, str]) -> DataFrame:
    """Cast text columns to their inferred types; a value that does not parse fails the job.

    Each column has one date layout: month first if all its values fit that, else day first.
    """
    stamps = [c for c in df.columns if types.get(c) == "timestamp"]
    month_first = df.agg(*[_all_parse(c, False).alias(c) for c in stamps]).first().asDict() if stamps else {}
    cols = []
    for c in df.columns:
        t = types.get(c, "text")
        v = F.nullif(F.trim(F.col(c).cast("string")), F.lit(""))
        if t == "text":
            cols.append(F.col(c).cast("string").alias(c))
        elif t == "timestamp":
            parsed = parse_timestamp(v, day_first=not month_first[c])
            bad = v.isNotNull() & parsed.isNull()
            cols.append(
                F.when(bad, F.raise_error(F.concat(F.lit(f"unparsable timestamp in {c}: "), v)))
                .otherwise(parsed)
                .alias(c)
            )
        else:
            cols.append(v.cast(TYPE_TO_SPARK[t]).alias(c))
    return df.select(*cols)
