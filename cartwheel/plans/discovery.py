"""Source discovery: measure the raw tables themselves.

Parquet files carry no catalog of keys or row counts, so discovery jobs
combine the declared keys, relationships and descriptions with
measurements taken from the data: one aggregate per table, then unions of
the small per-table results.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, DecimalType, IntegralType, StringType, TimestampNTZType, TimestampType

from cartwheel.operators.rules import union_all
from cartwheel.sources.catalog import FOREIGN_KEYS, PRIMARY_KEYS, RAW_TABLES, TABLE_DESCRIPTIONS
from cartwheel.sources.extracts import Extracts

TEMPORAL_TYPES = (DateType, TimestampType, TimestampNTZType)


def _table_measure(name: str, df: DataFrame) -> DataFrame:
    files = df.select(F.col("_metadata.file_path").alias("f"), F.col("_metadata.file_size").alias("s"))
    per_file = files.groupBy("f").agg(F.count(F.lit(1)).alias("n"), F.first("s").alias("s"))
    return per_file.agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("row_count"),
        F.coalesce(F.sum("s"), F.lit(0)).cast("bigint").alias("bytes"),
    ).select(F.lit(name).alias("table_name"), "row_count", "bytes")


def table_sizes(raw: Extracts) -> DataFrame:
    """Rows and stored bytes per raw table (file sizes counted once per file)."""
    return union_all([_table_measure(name, df) for name, df in raw.items()])


def table_inventory(raw: Extracts) -> DataFrame:
    sizes = table_sizes(raw)
    layer = sizes.agg(F.count(F.lit(1)).alias("tables_in_layer"))
    return sizes.crossJoin(F.broadcast(layer)).select(
        "table_name", "row_count",
        F.round(F.col("bytes") / F.lit(1048576), 2).cast("decimal(18,2)").alias("size_mb"),
        "tables_in_layer",
    )


# Name rules for the analytic role of a table: (substrings, category, priority); first match wins.
CLASSIFICATION_RULES = (
    (("customer",), "Customer", 1),
    (("person",), "Person", 2),
    (("order", "sales"), "Transaction", 3),
    (("product",), "Product", 4),
    (("address", "state"), "Location", 5),
)


def _first_match(name: Column, rules, pick) -> Column:
    expr = None
    for rule in rules:
        cond = None
        for s in rule[0]:
            c = F.lower(name).contains(s)
            cond = c if cond is None else cond | c
        val = pick(rule)
        expr = F.when(cond, val) if expr is None else expr.when(cond, val)
    return expr


def table_classification(raw: Extracts) -> DataFrame:
    counts = union_all([
        df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("table_name"), "row_count")
        for name, df in raw.items()
    ])
    name = F.col("table_name")
    tagged = counts.select(
        "table_name", "row_count",
        _first_match(name, CLASSIFICATION_RULES, lambda r: F.lit(r[1])).alias("category"),
        _first_match(name, CLASSIFICATION_RULES, lambda r: F.lit(r[2])).alias("priority"),
    )
    return tagged.filter(F.col("category").isNotNull())


def date_role(column: Column) -> Column:
    c = F.lower(column)
    return (
        F.when(c.rlike("order.*date") | c.contains("purchase"), "Transaction Date")
        .when(c.contains("birth"), "Birth Date")
        .when(c.contains("modified"), "Audit Date")
        .when(c.contains("ship"), "Fulfillment Date")
        .otherwise("Other Date")
    )


def temporal_columns(raw: Extracts) -> DataFrame:
    frames = []
    for name, df in raw.items():
        cols = [f for f in df.schema.fields if isinstance(f.dataType, TEMPORAL_TYPES)]
        if not cols:
            continue
        agg = df.agg(
            F.count(F.lit(1)).alias("_rows"),
            *[F.min(f.name).cast("timestamp_ntz").alias(f"_lo{i}") for i, f in enumerate(cols)],
            *[F.max(f.name).cast("timestamp_ntz").alias(f"_hi{i}") for i, f in enumerate(cols)],
        )
        frames.append(agg.select(F.inline(F.array(*[
            F.struct(
                F.lit(name).alias("table_name"), F.lit(f.name).alias("column_name"),
                F.lit(f.dataType.simpleString()).alias("data_type"), F.col("_rows").alias("row_count"),
                F.col(f"_lo{i}").alias("min_value"), F.col(f"_hi{i}").alias("max_value"),
            ) for i, f in enumerate(cols)
        ]))))
    return union_all(frames).withColumn("date_role", date_role(F.col("column_name"))).select(
        "table_name", "column_name", "data_type", "row_count", "date_role", "min_value", "max_value"
    )


def key_profile(raw: Extracts) -> DataFrame:
    frames = []
    for name, df in raw.items():
        keys = list(PRIMARY_KEYS[name])
        per_key = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"))
        measured = per_key.agg(
            F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("row_count"),
            F.count(F.lit(1)).alias("distinct_keys"),
        )
        frames.append(measured.select(F.inline(F.array(*[
            F.struct(F.lit(name).alias("table_name"), F.lit(k).alias("column_name"), F.lit(i + 1).alias("ordinal"),
                     F.col("row_count"), F.col("distinct_keys"))
            for i, k in enumerate(keys)
        ]))))
    return union_all(frames).withColumn("is_unique", F.col("row_count") == F.col("distinct_keys"))


def relationship_profile(raw: Extracts) -> DataFrame:
    frames = []
    for child, col, parent, pcol in FOREIGN_KEYS:
        keys = raw[parent].select(F.col(pcol).alias("_pk")).distinct()
        orphans = raw[child].select(col).dropna().join(keys, F.col(col) == F.col("_pk"), "left_anti")
        frames.append(orphans.agg(F.count(F.lit(1)).alias("orphan_rows")).select(
            F.lit(child).alias("child_table"), F.lit(col).alias("fk_column"),
            F.lit(parent).alias("parent_table"), F.lit(pcol).alias("parent_column"), "orphan_rows",
        ))
    rel = union_all(frames)
    out_deg = rel.groupBy("child_table").agg(F.count(F.lit(1)).alias("child_fk_count"))
    in_deg = rel.groupBy("parent_table").agg(F.count(F.lit(1)).alias("parent_fk_count"))
    return (
        rel.join(out_deg, "child_table").join(in_deg, "parent_table")
        .select("child_table", "fk_column", "parent_table", "parent_column", "child_fk_count",
                "parent_fk_count", "orphan_rows", (F.col("orphan_rows") == 0).alias("contained"))
    )


def _degrees(relationships: DataFrame, tables: DataFrame) -> DataFrame:
    out_deg = relationships.groupBy(F.col("child_table").alias("table_name")).agg(F.count(F.lit(1)).alias("out_degree"))
    in_deg = relationships.groupBy(F.col("parent_table").alias("table_name")).agg(F.count(F.lit(1)).alias("in_degree"))
    return (
        tables.join(out_deg, "table_name", "left").join(in_deg, "table_name", "left")
        .fillna(0, ["out_degree", "in_degree"])
        .withColumn("role", table_role(F.col("in_degree"), F.col("out_degree")))
    )


def table_role(in_deg: Column, out_deg: Column) -> Column:
    return (
        F.when((in_deg > out_deg) & (in_deg >= 2), "Hub (Dimension)")
        .when((out_deg > in_deg) & (out_deg >= 2), "Spoke (Fact)")
        .when((in_deg == 0) & (out_deg == 0), "Standalone")
        .otherwise("Bridge/Lookup")
    )


def table_roles(raw: Extracts) -> DataFrame:
    rel = relationship_profile(raw)
    names = table_sizes(raw).select("table_name")
    d = _degrees(rel, names).filter(F.col("in_degree") + F.col("out_degree") > 0)
    return d.select("table_name", F.col("out_degree").cast("bigint"), F.col("in_degree").cast("bigint"), "role",
                    (F.col("in_degree") + F.col("out_degree")).cast("bigint").alias("total_relationships"))


def column_profile(raw: Extracts) -> DataFrame:
    frames = []
    for name, df in raw.items():
        fields = df.schema.fields
        aggs = []
        for i, f in enumerate(fields):
            aggs.append(F.count_if(F.col(f.name).isNull()).alias(f"_n{i}"))
            if isinstance(f.dataType, StringType):
                aggs.append(F.max(F.char_length(f.name)).alias(f"_l{i}"))
        agg = df.agg(*aggs)
        structs = []
        for i, f in enumerate(fields):
            dec = isinstance(f.dataType, DecimalType)
            structs.append(F.struct(
                F.lit(name).alias("table_name"),
                F.lit(f.name).alias("column_name"),
                F.lit(i + 1).alias("ordinal"),
                F.lit(f.dataType.simpleString()).alias("data_type"),
                F.lit(f.dataType.precision if dec else None).cast("int").alias("numeric_precision"),
                F.lit(f.dataType.scale if dec else None).cast("int").alias("numeric_scale"),
                (F.col(f"_l{i}") if isinstance(f.dataType, StringType) else F.lit(None)).cast("int").alias("max_length"),
                F.col(f"_n{i}").cast("bigint").alias("null_count"),
            ))
        frames.append(agg.select(F.inline(F.array(*structs))))
    return union_all(frames).withColumn("has_nulls", F.col("null_count") > 0)


def value_profile(tables: Iterable[tuple[str, DataFrame]]) -> DataFrame:
    """Ranges of the numbers and blanks of the texts in every table, one aggregate for each table.

    Integer and decimal columns have least, greatest and mean value, zeros and
    negatives; text columns have values with a space at either end and values
    of nothing but spaces. Columns of other types give no row.
    """
    frames = []
    for name, df in tables:
        sums, rows = [], []
        for i, f in enumerate(df.schema.fields):
            number, c = isinstance(f.dataType, (IntegralType, DecimalType)), F.col(f"`{f.name}`")
            if not number and not isinstance(f.dataType, StringType):
                continue
            exact = c if number else F.lit(None)
            whole = c.cast("decimal(19,0)") if isinstance(f.dataType, IntegralType) else exact.cast("decimal(38,6)")
            held = {
                "value_count": F.count(c),
                "min_value": F.min(exact).cast("decimal(38,6)"),
                "max_value": F.max(exact).cast("decimal(38,6)"),
                "mean_value": F.sum(whole).cast("double") / F.nullif(F.count(c), F.lit(0)),
                "zero_count": F.count_if(c == 0) if number else F.lit(None).cast("bigint"),
                "negative_count": F.count_if(c < 0) if number else F.lit(None).cast("bigint"),
                "padded_count": F.lit(None).cast("bigint") if number else F.count_if(c.startswith(" ") | c.endswith(" ")),
                "blank_count": F.lit(None).cast("bigint") if number else F.count_if(F.trim(c) == ""),
            }
            sums.append(F.struct(*[v.alias(k) for k, v in held.items()]).alias(f"_{i}"))
            names = F.lit(name).alias("table_name"), F.lit(f.name).alias("column_name")
            rows.append(F.struct(*names, *[F.col(f"_{i}.{k}").alias(k) for k in held]))
        if rows:
            frames.append(df.agg(*sums).select(F.inline(F.array(*rows))))
    return union_all(frames)


def approx_column_cardinality(raw: Extracts, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct non-null values for every column.

    Each table is unpivoted to (column, value as text) and aggregated by
    column, so there is one sketch per column group rather than one wide
    aggregation buffer per table; the text form keeps values exact.
    """
    frames = []
    for name, df in raw.items():
        cells = df.select(F.inline(F.array(*[
            F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("v")) for c in df.columns
        ])))
        est = cells.groupBy("column_name").agg(F.approx_count_distinct("v", rsd).cast("double").alias("approx_distinct"))
        # Every column gets a row, including those of an empty table.
        names = df.sparkSession.createDataFrame([(c,) for c in df.columns], "column_name string")
        frames.append(
            names.join(est, "column_name", "left").select(
                F.lit(name).alias("table_name"), "column_name",
                F.coalesce("approx_distinct", F.lit(0.0)).alias("approx_distinct"),
            )
        )
    return union_all(frames)


# Shorter category rule of the overview: (substrings, category); first match wins, else Other.
OVERVIEW_CATEGORIES = (
    (("customer", "person"), "Customer"),
    (("order", "sales"), "Transaction"),
    (("product",), "Product"),
)


def source_overview(raw: Extracts) -> DataFrame:
    """One row per table: size, relationship degrees, role, date columns, description and category."""
    spark = raw.spark
    sizes = table_inventory(raw)
    rel = relationship_profile(raw)
    deg = _degrees(rel, sizes.select("table_name"))
    dates = temporal_columns(raw).groupBy("table_name").agg(
        F.count(F.lit(1)).alias("date_column_count"),
        F.array_join(F.array_sort(F.collect_list("column_name")), ", ").alias("date_columns"),
    )
    desc = spark.createDataFrame(sorted(TABLE_DESCRIPTIONS.items()), "table_name string, description string")
    cat = _first_match(F.col("table_name"), OVERVIEW_CATEGORIES, lambda r: F.lit(r[1]))
    return (
        sizes.join(deg, "table_name").join(dates, "table_name", "left").join(desc, "table_name", "left")
        .select(
            "table_name", "row_count", "size_mb",
            F.col("in_degree").cast("bigint").alias("in_degree"),
            F.col("out_degree").cast("bigint").alias("out_degree"),
            "role",
            F.coalesce("date_column_count", F.lit(0)).cast("bigint").alias("date_column_count"),
            "date_columns", "description",
            F.coalesce(cat, F.lit("Other")).alias("category"),
        )
    )


def data_dictionary(raw: Extracts, tables: tuple[str, ...] = RAW_TABLES) -> DataFrame:
    """Per column of ``tables``: type, key flag, referenced column, description and measured profile."""
    spark = raw.spark
    cols = column_profile(raw).filter(F.col("table_name").isin(*tables))
    keys = spark.createDataFrame(
        [(t, c, i + 1) for t, ks in PRIMARY_KEYS.items() for i, c in enumerate(ks)],
        "table_name string, column_name string, key_ordinal int",
    )
    refs = spark.createDataFrame(
        [(t, c, f"{p}.{pc}") for t, c, p, pc in FOREIGN_KEYS],
        "table_name string, column_name string, references string",
    )
    desc = spark.createDataFrame(sorted(TABLE_DESCRIPTIONS.items()), "table_name string, table_description string")
    out = cols.join(keys, ["table_name", "column_name"], "left").join(refs, ["table_name", "column_name"], "left")
    out = out.join(desc, "table_name", "left")
    description = (
        F.when(F.col("key_ordinal").isNotNull() & F.col("references").isNotNull(),
               F.concat(F.lit("Key part referencing "), F.col("references")))
        .when(F.col("key_ordinal").isNotNull(), F.lit("Primary key column"))
        .when(F.col("references").isNotNull(), F.concat(F.lit("References "), F.col("references")))
        .when(F.col("column_name") == "rowguid", F.lit("Source row identifier"))
        .when(F.col("column_name") == "modifieddate", F.lit("Last change time in the source"))
        .otherwise(F.concat(F.lit("Attribute of: "), F.col("table_description")))
    )
    return out.select(
        "table_name", "column_name", "ordinal", "data_type",
        F.col("key_ordinal").isNotNull().alias("is_key"),
        F.col("references").alias("referenced_column"),
        description.alias("description"),
        "numeric_precision", "numeric_scale", "max_length", "null_count", "has_nulls",
    )
