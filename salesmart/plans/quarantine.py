"""A build that finishes on dirty data: rows that break the rules are set aside first.

Every source is judged against the rows that are kept of the sources it refers to, so a row whose
parent was set aside goes too.  Each judged table is stored once, with the first rule that a row broke
in column ``broken_rule`` (null for kept rows); the models are built from the kept rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from salesmart.operators.quality import DIM_CUSTOMERS_CONTRACT, check_relationships
from salesmart.plans.models import SPEC_BY_NAME
from salesmart.plans.refresh import build_marts
from salesmart.sources import sinks
from salesmart.sources.scan import Sources
from salesmart.sources.schemas import SOURCE_SCHEMAS

RULE = "broken_rule"
LONGEST = {c.name: c.max_length for c in DIM_CUSTOMERS_CONTRACT if c.max_length}
STATUS_SCHEMA = "layer string, name string, row_count bigint, quarantined_rows bigint"


def _known(df: DataFrame, column: str, parent: DataFrame, key: str) -> DataFrame:
    """Add ``<column>_known``: whether ``column`` is a ``key`` of ``parent``; it is false for NULL."""
    keys = parent.select(F.col(key).alias(column)).distinct().withColumn(f"{column}_known", F.lit(True))
    return df.join(keys, column, "left").withColumn(f"{column}_known", F.coalesce(f"{column}_known", F.lit(False)))


def _known_but(df: DataFrame, column: str, unknown: DataFrame) -> DataFrame:
    """Like :func:`_known`, from the few values of ``column`` that are unknown."""
    marked = unknown.select(column).withColumn("_unknown", F.lit(True))
    return (df.join(marked, column, "left")
            .withColumn(f"{column}_known", F.col(column).isNotNull() & F.col("_unknown").isNull()).drop("_unknown"))


def _judge(df: DataFrame, columns: list[str], rules: dict[str, Column], one_per: tuple[str, ...] = (),
           best: tuple[Column, ...] = ()) -> DataFrame:
    """``columns`` and the first of ``rules`` that holds.  Of the kept rows with equal ``one_per`` only the ``best`` stays."""
    broken = F.coalesce(*[F.when(condition, F.lit(name)) for name, condition in rules.items()], F.lit(None).cast("string"))
    judged = df.withColumn(RULE, broken)
    if one_per:
        place = F.row_number().over(Window.partitionBy(*one_per, F.col(RULE).isNull()).orderBy(*best or one_per))
        judged = (judged.withColumn("_place", place)
                  .withColumn(RULE, F.when(F.col(RULE).isNull() & (F.col("_place") > 1), "repeated").otherwise(F.col(RULE))))
    return judged.select(*columns, RULE)


def _too_long(column: Column | str, name: str) -> Column:
    return F.coalesce(F.char_length(column) > LONGEST[name], F.lit(False))


def _buyers(buyers: DataFrame, nations: DataFrame, regions: DataFrame) -> DataFrame:
    """Judge buyers, also by the names of their nation and region, which the buyer dimension holds."""
    named = (nations.join(regions, nations.n_regionkey == regions.r_regionkey)
             .groupBy(F.col("n_nationkey").alias("c_nationkey"))
             .agg(F.max(_too_long("n_name", "nation") | _too_long("r_name", "region")).alias("_place_too_long")))
    own = {"c_name": "name", "c_address": "address", "c_phone": "phone_number", "c_mktsegment": "market_segment"}
    too_long = F.coalesce("_place_too_long", F.lit(False))
    for column, name in own.items():
        too_long = too_long | _too_long(column, name)
    return _judge(buyers.join(named, "c_nationkey", "left"), buyers.columns,
                  {"unknown nation": F.col("_place_too_long").isNull(), "text too long": too_long}, ("c_custkey",))


def judge(sources: Sources, store) -> dict[str, DataFrame]:
    """Judge all sources in order; ``store(name, build)`` keeps each result before the next one reads it."""
    judged: dict[str, DataFrame] = {}

    def kept(name: str) -> DataFrame:
        return judged[name].where(F.col(RULE).isNull()).drop(RULE)

    def add(name: str, build) -> None:
        judged[name] = store(name, lambda: build(sources.table(name)))

    def regions(df):
        return _judge(df, df.columns, {})

    def nations(df):
        return _judge(_known(df, "n_regionkey", kept("geo_regions"), "r_regionkey"), df.columns,
                      {"unknown region": ~F.col("n_regionkey_known")})

    def suppliers(df):
        return _judge(_known(df, "s_nationkey", kept("geo_nations"), "n_nationkey"), df.columns,
                      {"unknown nation": ~F.col("s_nationkey_known")}, ("s_suppkey",))

    def parts(df):
        return _judge(df, df.columns, {}, ("p_partkey",))

    def offers(df):
        both = _known(_known(df, "ps_suppkey", kept("supplier_firms"), "s_suppkey"), "ps_partkey", kept("catalog_parts"), "p_partkey")
        return _judge(both, df.columns, {"unknown part": ~F.col("ps_partkey_known"), "unknown supplier": ~F.col("ps_suppkey_known")},
                      ("ps_partkey", "ps_suppkey"))

    def orders(df):
        return _judge(_known(df, "o_custkey", kept("buyer_accounts"), "c_custkey"), df.columns,
                      {"negative price": F.col("o_totalprice") < 0,
                       "unknown buyer": F.col("o_custkey").isNotNull() & ~F.col("o_custkey_known")})

    def lines(df):
        # Whole lines move once, to their orders, and the search for repeated lines reuses that.  Parts and suppliers that
        # are not known are listed and stored first: such a list is short as a rule, and then comes to the lines.
        known = df
        for column, parent, key in (("l_partkey", "catalog_parts", "p_partkey"), ("l_suppkey", "supplier_firms", "s_suppkey")):
            unknown = store(f"unknown_{column}", lambda column=column, parent=parent, key=key: check_relationships(
                df.select(column).distinct(), column, kept(parent), key))
            known = _known_but(known, column, unknown)
        known = _known(known, "l_orderkey", kept("order_headers"), "o_orderkey")
        latest = F.col("loaded_at").desc_nulls_last() if "loaded_at" in df.columns else F.lit(0)
        return _judge(known, df.columns,
                      {"unknown order": ~F.col("l_orderkey_known"), "unknown part": ~F.col("l_partkey_known"),
                       "unknown supplier": ~F.col("l_suppkey_known"),
                       "unknown status": F.coalesce(~F.col("l_linestatus").isin("P", "F", "O"), F.lit(False))},
                      ("l_orderkey", "l_linenumber"), (latest, F.col("l_partkey"), F.col("l_suppkey")))

    add("geo_regions", regions)
    add("geo_nations", nations)
    add("supplier_firms", suppliers)
    add("buyer_accounts", lambda df: _buyers(df, kept("geo_nations"), kept("geo_regions")))
    add("catalog_parts", parts)
    add("supply_offers", offers)
    add("order_headers", orders)
    add("order_lines", lines)
    return judged


def refresh_with_quarantine(spark: SparkSession, sources: Sources, run_folder: str,
                            external_parts_path: str | None = None) -> DataFrame:
    """Set bad rows aside, build every model from the rest, and return the stored status table.

    ``run_folder`` is that of :func:`~salesmart.plans.refresh.build_marts` and also holds the judged tables, under
    ``judged/<table>``; a build that is run again with it goes on where it stopped.  One row for each source, with the
    rows kept and set aside, and one for each model.
    """
    def store(name: str, build) -> DataFrame:
        return sinks.stored_once(spark, f"{run_folder}/judged/{name}", build)

    judged = judge(sources, store)
    counts = {name: df.agg(F.count_if(F.col(RULE).isNull()), F.count(RULE)).first() for name, df in judged.items()}
    kept = Sources(frames={name: df.where(F.col(RULE).isNull()).drop(RULE) for name, df in judged.items()})
    status = build_marts(spark, kept, run_folder, external_parts_path=external_parts_path)
    rows = [("source", name, *counts[name]) for name in SOURCE_SCHEMAS]
    rows += [(SPEC_BY_NAME[r["model_name"]].layer, r["model_name"], r["row_count"], None) for r in status.collect()]
    # One file keeps the rows in order, so that a build that is run again returns the same table.
    status = spark.createDataFrame(rows, STATUS_SCHEMA).coalesce(1)
    return sinks.materialize_table(status, "quarantine_status", f"{run_folder}/quarantine_status")


def set_aside(judged: DataFrame) -> DataFrame:
    """The rows of a judged table that were set aside, with the rule each broke."""
    return judged.where(F.col(RULE).isNotNull())
