"""Bronze → silver: split each bronze parent into star-schema dimensions and facts.

The column-mapping table lists, per parent and target, the mapped columns, which
of them form the target's key, an optional transformation and an optional
rename. It is small and fixed-size, so it is collected once into
:class:`TargetSpec` objects; all row work stays on Spark.

* A **dimension** (``dim_…``) holds one row per key with the attributes of the
  key's latest parent row: greatest version, then tiebreak, then parent key.
* A **fact** (``fct_…``) holds one row per parent row and, for every dimension of
  the same parent whose key it maps, a ``<dimension>_id`` column: the key when
  the dimension holds it, else NULL. The lookups never drop or repeat a row.

Transformations: NULL means none; ``foreign key`` declares that the key also
references the parent row; ``NAME()`` applies the SQL function to the column;
anything else is a Spark SQL expression.
"""

from __future__ import annotations

import logging
import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, replace

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tierwell.operators.checks import foreign_key_check, primary_key_check
from tierwell.plans.bronze import (
    RAW_KEYS,
    TIEBREAK,
    VERSION_COL,
    snapshot,
    upsert_table,
)
from tierwell.plans.bronze import READINGS_SNAPSHOT_SQL as _READINGS
from tierwell.plans.bronze import SALES_SNAPSHOT_SQL as _SALES
from tierwell.plans.bronze import WEATHER_SNAPSHOT_SQL as _WEATHER
from tierwell.session import run_folder
from tierwell.sources.tables import Warehouse, read_table

log = logging.getLogger(__name__)

_FUNCTION_CALL = re.compile(r"^\s*([A-Za-z_][A-Za-z0-9_]*)\s*\(\s*\)\s*$")
_BRONZE_PREFIX = re.compile(r"^bronze\.", re.IGNORECASE)


def transformation_kind(text: str | None) -> str:
    if text is None:
        return "none"
    if text.strip().lower() == "foreign key":
        return "foreign_key"
    if _FUNCTION_CALL.match(text):
        return "function"
    return "expression"


def bare_source(name: str) -> str:
    """A mapping source name without its ``bronze.`` prefix, in lower case."""
    return _BRONZE_PREFIX.sub("", name.strip()).lower()


def bare_source_col(col: Column) -> Column:
    return F.lower(F.regexp_replace(F.trim(col), r"(?i)^bronze\.", ""))


@dataclass
class ColumnSpec:
    column_name: str
    is_key: bool
    transformation: str | None = None
    target_column: str | None = None

    @property
    def output_name(self) -> str:
        return self.target_column or self.column_name

    @property
    def kind(self) -> str:
        return transformation_kind(self.transformation)


@dataclass
class TargetSpec:
    source: str
    target: str
    columns: list[ColumnSpec] = field(default_factory=list)

    @property
    def kind(self) -> str:
        if self.target.lower().startswith("dim_"):
            return "dimension"
        if self.target.lower().startswith("fct_"):
            return "fact"
        return "other"

    @property
    def keys(self) -> list[ColumnSpec]:
        return [c for c in self.columns if c.is_key]


@dataclass
class Parent:
    """A bronze parent: its rows, key and version order."""
    name: str
    df: DataFrame
    keys: list[str]
    version_col: str = VERSION_COL
    tiebreak: tuple[str, ...] = TIEBREAK

    def replaced(self, df: DataFrame) -> Parent:
        """The same parent with other rows."""
        return replace(self, df=df)


def read_mapping(mapping: DataFrame) -> list[TargetSpec]:
    """Collect the mapping once into target specs, in stored row order.

    Rows equal in source, target and column are copies; the first is kept.
    """
    cols = mapping.columns
    select = [F.col("source_table"), F.col("target_table"), F.col("column_name"),
              F.col("is_primary_key"), F.col("transformation")]
    select.append(F.col("target_column") if "target_column" in cols else F.lit(None).cast("string"))
    specs: dict[tuple[str, str], TargetSpec] = {}
    seen = set()
    for r in mapping.select(*select).collect():
        src = bare_source(r[0])
        ident = (src, r[1], r[2].lower())
        if ident in seen:
            continue
        seen.add(ident)
        spec = specs.setdefault((src, r[1]), TargetSpec(src, r[1]))
        spec.columns.append(ColumnSpec(r[2], r[3] == "TRUE", r[4], r[5]))
    return list(specs.values())


def _resolve(parent: DataFrame, spec: TargetSpec) -> tuple[list[tuple[ColumnSpec, str]], list[str]]:
    by_lower = {c.lower(): c for c in parent.columns}
    present, missing = [], []
    for c in spec.columns:
        actual = by_lower.get(c.column_name.lower())
        if actual is None:
            missing.append(c.column_name)
        else:
            present.append((c, actual))
    return present, sorted(missing)


def column_transform(spec: ColumnSpec, parent_column: str) -> Column:
    """The mapped value of one column, renamed to its output name."""
    kind = spec.kind
    src = F.col(parent_column)
    if kind == "function":
        name = _FUNCTION_CALL.match(spec.transformation).group(1)
        value = F.call_function(name, src)
    elif kind == "expression":
        value = F.expr(spec.transformation)
    else:
        value = src
    return value.alias(spec.output_name)


def mapped_projection(parent: DataFrame, spec: TargetSpec) -> tuple[DataFrame, list[str]]:
    """Project the parent onto the target's mapped columns (types kept), applying
    transformations and renames. Returns the frame and the mapped columns the
    parent lacks, which are left out."""
    present, missing = _resolve(parent, spec)
    return parent.select(*[column_transform(c, a) for c, a in present]), missing


class MissingKeyError(ValueError):
    pass


# Inside the latest parent row of a dimension key: what it won by.
ORDER = "__order"


def _key_columns(parent: Parent, spec: TargetSpec) -> tuple[list[tuple[ColumnSpec, str]], list[tuple[ColumnSpec, str]]]:
    """The mapped columns that form the target's key, and the others, with their parent columns."""
    present, _ = _resolve(parent.df, spec)
    keys = [(c, a) for c, a in present if c.is_key]
    if len(keys) != len(spec.keys) or not keys:
        raise MissingKeyError(f"{spec.target}: key column missing from {parent.name}")
    return keys, [(c, a) for c, a in present if not c.is_key]


def keyed_like_parent(parent: Parent, spec: TargetSpec) -> bool:
    """Whether the target has one row for each parent row, which is unique on its key."""
    return sorted(c.column_name.lower() for c in spec.keys) == sorted(k.lower() for k in parent.keys)


def latest_rows(parent: Parent, spec: TargetSpec) -> DataFrame:
    """Each non-NULL key of a dimension with its latest parent row, packed as ``__latest``."""
    keys, attrs = _key_columns(parent, spec)
    df = parent.df.dropna(subset=[a for _, a in keys])
    order = [parent.version_col, *parent.tiebreak, *parent.keys]
    packed = F.struct(F.struct(*order).alias(ORDER), *[column_transform(c, a) for c, a in attrs])
    return (df.select(*[column_transform(c, a) for c, a in keys], packed.alias("__latest"))
            .groupBy(*[c.output_name for c, _ in keys]).agg(F.max("__latest").alias("__latest")))


def unpacked(latest: DataFrame, parent: Parent, spec: TargetSpec) -> DataFrame:
    """The dimension whose rows :func:`latest_rows` packed."""
    return latest.select(*[F.col(c.output_name) if c.is_key else F.col(f"__latest.{c.output_name}")
                           for c, _ in _resolve(parent.df, spec)[0]])


def dimension_load(parent: Parent, spec: TargetSpec) -> tuple[DataFrame, list[str]]:
    """One row per non-NULL key with the attributes of its latest parent row."""
    keys, _ = _key_columns(parent, spec)
    if keyed_like_parent(parent, spec):
        return mapped_projection(parent.df.dropna(subset=[a for _, a in keys]), spec)
    return unpacked(latest_rows(parent, spec), parent, spec), _resolve(parent.df, spec)[1]


def linked_dimensions(fact: TargetSpec, specs: Sequence[TargetSpec]) -> list[TargetSpec]:
    """Dimensions of the fact's parent whose whole key the fact maps."""
    mapped = {c.column_name.lower() for c in fact.columns}
    return [d for d in specs
            if d.kind == "dimension" and d.source == fact.source and d.keys
            and all(k.column_name.lower() in mapped for k in d.keys)]


def dimension_id(dim: TargetSpec, cols: Sequence[Column]) -> Column:
    if len(cols) == 1:
        return cols[0]
    return F.sha2(F.to_json(F.struct(*cols)), 256)


def fact_load(parent: Parent, spec: TargetSpec,
              dims: Mapping[str, tuple[TargetSpec, DataFrame]]) -> tuple[DataFrame, list[str]]:
    """One row per parent row plus ``<dim>_id`` for every linked dimension.

    Each lookup is a left join against the dimension, which holds each key once, so a
    fact row is neither dropped nor repeated. Adaptive execution broadcasts a small
    dimension and splits a key that holds a large share of the facts (such as a
    walk-in customer); an aggregate below the join would keep it from doing so.
    """
    present, missing = _resolve(parent.df, spec)
    if len([c for c, _ in present if c.is_key]) != len(spec.keys):
        raise MissingKeyError(f"{spec.target}: key column missing from {parent.name}")
    fact, _ = mapped_projection(parent.df, spec)
    out_name = {c.column_name.lower(): c.output_name for c, _ in present}
    for name, (dspec, ddf) in dims.items():
        fact_cols = [out_name.get(k.column_name.lower()) for k in dspec.keys]
        if any(c is None for c in fact_cols):
            fact = fact.withColumn(f"{name}_id", F.lit(None))
            continue
        dim_cols = [k.output_name for k in dspec.keys]
        lookup = ddf.select(*dim_cols).toDF(*[f"__d{i}" for i in range(len(dim_cols))])
        lookup = lookup.withColumn(f"{name}_id",
                                   dimension_id(dspec, [F.col(f"__d{i}") for i in range(len(dim_cols))]))
        same = [F.col(c) == F.col(f"__d{i}") for i, c in enumerate(fact_cols)]
        fact = fact.join(lookup, same, "left").drop(*[f"__d{i}" for i in range(len(dim_cols))])
    return fact, missing


REPORT_SCHEMA = T.StructType([
    T.StructField("target_table", T.StringType()),
    T.StructField("source_table", T.StringType()),
    T.StructField("kind", T.StringType()),
    T.StructField("status", T.StringType()),
    T.StructField("row_count", T.LongType()),
    T.StructField("missing_columns", T.StringType()),
])


def build_target(parent: Parent, spec: TargetSpec, specs: Sequence[TargetSpec],
                 dim_frames: Mapping[str, DataFrame]) -> tuple[DataFrame, list[str]]:
    if spec.kind == "dimension":
        return dimension_load(parent, spec)
    dims = {d.target: (d, dim_frames[d.target]) for d in linked_dimensions(spec, specs)
            if d.target in dim_frames}
    return fact_load(parent, spec, dims)


def bronze_to_silver(parents: Mapping[str, Parent], mapping: DataFrame,
                     warehouse: Warehouse, layer: str = "silver",
                     specs: Sequence[TargetSpec] | None = None) -> DataFrame:
    """Write every mapped target of every parent, dimensions before facts, and
    report each target's outcome.

    A failed dimension makes the facts linked to it ``skipped``; other targets go
    on. Every written target's key is checked for uniqueness and every fact's
    dimension references are checked; rerunning writes the same tables.
    """
    specs = list(specs) if specs is not None else read_mapping(mapping)
    by_name = {bare_source(n): p for n, p in parents.items()}
    rows: list[tuple] = []
    failed: set[str] = set()
    ordered = ([s for s in specs if s.kind == "dimension"]
               + [s for s in specs if s.kind != "dimension"])
    for spec in ordered:
        parent = by_name.get(spec.source)
        missing_txt = None
        if parent is None:
            rows.append((spec.target, spec.source, spec.kind, "failed", None, None))
            failed.add(spec.target)
            continue
        _, missing = _resolve(parent.df, spec)
        missing_txt = ", ".join(missing) if missing else None
        links = linked_dimensions(spec, specs) if spec.kind == "fact" else []
        if any(d.target in failed for d in links):
            rows.append((spec.target, spec.source, spec.kind, "skipped", None, missing_txt))
            continue
        try:
            dim_frames = {d.target: warehouse.read(layer, d.target) for d in links}
            df, _ = build_target(parent, spec, specs, dim_frames)
            counted = Observation()
            warehouse.write(df.observe(counted, F.count(F.lit(1)).alias("rows")), layer, spec.target)
            written = warehouse.read(layer, spec.target)
            key_names = [c.output_name for c in spec.keys]
            if primary_key_check(written, key_names, distinct_rows=False).limit(1).count():
                raise ValueError(f"{spec.target}: key is not unique")
            for d in links:
                orphans = foreign_key_check(
                    written.filter(F.col(f"{d.target}_id").isNull()),
                    warehouse.read(layer, d.target),
                    {spec_col_out(spec, k): k.output_name for k in d.keys}).limit(1).count()
                if orphans:
                    log.warning("%s has rows whose %s key is not in %s", spec.target, d.target, d.target)
            rows.append((spec.target, spec.source, spec.kind, "loaded", int(counted.get["rows"]),
                         missing_txt))
        except Exception as exc:  # reported per target
            log.warning("silver target %s failed: %s", spec.target, exc)
            failed.add(spec.target)
            rows.append((spec.target, spec.source, spec.kind, "failed", None, missing_txt))
    return warehouse.spark.createDataFrame(rows, REPORT_SCHEMA)


def spec_col_out(spec: TargetSpec, key: ColumnSpec) -> str:
    for c in spec.columns:
        if c.column_name.lower() == key.column_name.lower():
            return c.output_name
    return key.column_name


# ---------------------------------------------------------------------------
# Jobs over a folder of raw Parquet tables.
# ---------------------------------------------------------------------------

def bronze_parents(spark: SparkSession, folder: str,
                   warehouse: Warehouse | None = None) -> dict[str, Parent]:
    """Bronze snapshots of the raw tables, as written tables when a warehouse is
    given and as lazy DataFrames otherwise."""
    parents = {}
    for name, key in RAW_KEYS.items():
        raw = read_table(spark, folder, name)
        if warehouse is not None:
            upsert_table(warehouse, "bronze", name, snapshot(raw, key), key)
            df = warehouse.read("bronze", name)
        else:
            df = snapshot(raw, key)
        parents[name] = Parent(name, df, [key])
    return parents


def silver_frames(spark: SparkSession, folder: str,
                  parents: Mapping[str, Parent] | None = None) -> dict[str, DataFrame]:
    """Every mapped silver target as a lazy DataFrame (dimensions first)."""
    specs = read_mapping(read_table(spark, folder, "column_mapping"))
    parents = parents or bronze_parents(spark, folder)
    frames: dict[str, DataFrame] = {}
    for spec in sorted(specs, key=lambda s: s.kind != "dimension"):
        parent = parents.get(spec.source)
        if parent is None:
            continue
        try:
            frames[spec.target], _ = build_target(parent, spec, specs, frames)
        except MissingKeyError:
            continue
    return frames


def bronze_to_silver_run(spark: SparkSession, folder: str) -> DataFrame:
    wh = Warehouse(spark, run_folder(spark, "bronze_to_silver"))
    parents = bronze_parents(spark, folder, wh)
    return bronze_to_silver(parents, read_table(spark, folder, "column_mapping"), wh)


def _target(spark: SparkSession, folder: str, source: str, target: str) -> DataFrame:
    specs = read_mapping(read_table(spark, folder, "column_mapping"))
    key = RAW_KEYS[source]
    parent = Parent(source, snapshot(read_table(spark, folder, source), key), [key])
    spec = next(s for s in specs if s.source == source and s.target == target)
    dim_frames = {d.target: dimension_load(parent, d)[0] for d in linked_dimensions(spec, specs)}
    return build_target(parent, spec, specs, dim_frames)[0]


def silver_dim_customer(spark: SparkSession, folder: str) -> DataFrame:
    return _target(spark, folder, "raw_sales", "dim_customer")


def silver_dim_product(spark: SparkSession, folder: str) -> DataFrame:
    return _target(spark, folder, "raw_sales", "dim_product")


def silver_fct_transactions(spark: SparkSession, folder: str) -> DataFrame:
    return _target(spark, folder, "raw_sales", "fct_transactions")


def silver_dim_weather_details(spark: SparkSession, folder: str) -> DataFrame:
    return _target(spark, folder, "raw_weather", "dim_weather_details")


def silver_dim_weather_severity(spark: SparkSession, folder: str) -> DataFrame:
    return _target(spark, folder, "raw_weather", "dim_weather_severity")


def silver_fct_weather(spark: SparkSession, folder: str) -> DataFrame:
    return _target(spark, folder, "raw_weather", "fct_weather")


def silver_dim_machine(spark: SparkSession, folder: str) -> DataFrame:
    return _target(spark, folder, "raw_readings", "dim_machine")


def silver_fct_readings(spark: SparkSession, folder: str) -> DataFrame:
    return _target(spark, folder, "raw_readings", "fct_readings")


RAW_TABLE_NAMES = tuple(RAW_KEYS)


def mapping_column_check(spark: SparkSession, folder: str) -> DataFrame:
    """Validate every mapping row against the bronze parents' schemas.

    The parents' schemas are metadata (a few dozen fields), turned into a small
    DataFrame and broadcast into a join with the mapping rows."""
    mapping = read_table(spark, folder, "column_mapping")
    schema_rows = []
    for name in RAW_TABLE_NAMES:
        for f in read_table(spark, folder, name).schema.fields:
            schema_rows.append((name, f.name.lower(), f.dataType.simpleString().lower()))
    schemas = spark.createDataFrame(schema_rows, "s_parent string, col string, data_type string")
    known = spark.createDataFrame([(n,) for n in RAW_TABLE_NAMES], "parent string")
    m = mapping.select("source_table", "target_table", "column_name", "transformation",
                       bare_source_col(F.col("source_table")).alias("parent"))
    m = (m.join(F.broadcast(known.withColumn("__known", F.lit(True))), "parent", "left")
          .join(F.broadcast(schemas), (F.col("parent") == F.col("s_parent"))
                & (F.lower(F.col("column_name")) == F.col("col")), "left"))
    status = (F.when(F.col("__known").isNull(), "unknown_source")
              .when(F.col("col").isNull(), "missing_column").otherwise("ok"))
    tkind = (F.when(F.col("transformation").isNull(), "none")
             .when(F.lower(F.trim("transformation")) == "foreign key", "foreign_key")
             .when(F.col("transformation").rlike(r"^\s*[A-Za-z_][A-Za-z0-9_]*\s*\(\s*\)\s*$"), "function")
             .otherwise("expression"))
    return m.select("source_table", "target_table", "column_name",
                    F.col("parent"), status.alias("status"),
                    F.when(status == "ok", F.col("data_type")).alias("data_type"),
                    tkind.alias("transformation_kind")).distinct()


def mapping_targets_per_source(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct targets of each parent with their mapped column count and keys."""
    m = read_table(spark, folder, "column_mapping")
    return (m.groupBy(bare_source_col(F.col("source_table")).alias("source_table"), "target_table")
            .agg(F.count(F.lit(1)).alias("column_count"),
                 F.array_sort(F.collect_list(F.when(F.col("is_primary_key") == "TRUE",
                                                    F.col("column_name")))).alias("__keys"))
            .select("source_table", "target_table", "column_count",
                    F.when(F.size("__keys") > 0, F.array_join("__keys", ", ")).alias("key_columns")))


# Reference SQL (DuckDB) for the mapping summaries.
MAPPING_TARGETS_SQL = """
SELECT lower(regexp_replace(trim(source_table), '^(?i)bronze\\.', '')) AS source_table, target_table,
       count(*) AS column_count,
       string_agg(CASE WHEN is_primary_key = 'TRUE' THEN column_name END, ', ' ORDER BY column_name) AS key_columns
FROM column_mapping GROUP BY ALL
"""


def _from_bronze(snapshot_sql: str) -> str:
    return "(" + snapshot_sql + ")"


# Reference SQL (DuckDB) for the silver targets, over the bronze snapshots.
DIM_CUSTOMER_SQL = """
SELECT customer_id, customer_name, phone_number, upper(state) AS state FROM (
  SELECT *, row_number() OVER (PARTITION BY customer_id
                               ORDER BY date_inserted DESC, batch_no DESC, transaction_id DESC) AS rk
  FROM """ + _from_bronze(_SALES) + """ WHERE customer_id IS NOT NULL)
WHERE rk = 1
"""

DIM_PRODUCT_SQL = """
SELECT product_id, product_name, product_description AS description FROM (
  SELECT *, row_number() OVER (PARTITION BY product_id
                               ORDER BY date_inserted DESC, batch_no DESC, transaction_id DESC) AS rk
  FROM """ + _from_bronze(_SALES) + """ WHERE product_id IS NOT NULL)
WHERE rk = 1
"""

FCT_TRANSACTIONS_SQL = """
SELECT transaction_id, product_id, customer_id, transaction_date, quantity, amount,
       customer_id AS dim_customer_id, product_id AS dim_product_id
FROM """ + _from_bronze(_SALES)

DIM_WEATHER_DETAILS_SQL = ("SELECT weather_id, state, temperature, humidity, weather_condition FROM "
                           + _from_bronze(_WEATHER))

DIM_WEATHER_SEVERITY_SQL = ("SELECT weather_id, weather_severity, wind_speed, precipitation, region FROM "
                            + _from_bronze(_WEATHER))

FCT_WEATHER_SQL = ("SELECT weather_id, transaction_date, weather_id AS dim_weather_details_id, "
                   "weather_id AS dim_weather_severity_id FROM " + _from_bronze(_WEATHER))

DIM_MACHINE_SQL = """
SELECT machine_id, machine_type FROM (
  SELECT *, row_number() OVER (PARTITION BY machine_id
                               ORDER BY date_inserted DESC, batch_no DESC, reading_id DESC) AS rk
  FROM """ + _from_bronze(_READINGS) + """ WHERE machine_id IS NOT NULL)
WHERE rk = 1
"""

FCT_READINGS_SQL = """
SELECT reading_id, machine_id, ts, machine_type, product_id, product_type, temperature, vibration,
       power_kw, pressure, humidity, units, defects, trim(status) AS status, downtime_min,
       machine_id AS dim_machine_id
FROM """ + _from_bronze(_READINGS)


ORPHANS_SCHEMA = "fact_table string, dimension_table string, fact_rows bigint, orphan_rows bigint"


def fact_dimension_orphans(spark: SparkSession, folder: str) -> DataFrame:
    """For every fact and each dimension it links to: fact rows, and fact rows
    whose non-NULL natural key has no row in the dimension (they carry a NULL
    dimension id). Built on the silver layer as a load writes it."""
    specs = read_mapping(read_table(spark, folder, "column_mapping"))
    frames = silver_frames(spark, folder)
    parts = []
    for fact in [s for s in specs if s.kind == "fact" and s.target in frames]:
        fdf = frames[fact.target]
        for dim in linked_dimensions(fact, specs):
            if dim.target not in frames:
                continue
            on = {spec_col_out(fact, k): k.output_name for k in dim.keys}
            orphans = foreign_key_check(fdf.select(*on), frames[dim.target], on)
            parts.append(fdf.agg(F.lit(1).alias("__one"), F.count(F.lit(1)).alias("fact_rows"))
                         .join(orphans.agg(F.lit(1).alias("__one"), F.count(F.lit(1)).alias("orphan_rows")),
                               "__one")
                         .select(F.lit(fact.target).alias("fact_table"),
                                 F.lit(dim.target).alias("dimension_table"), "fact_rows", "orphan_rows"))
    if not parts:
        return spark.createDataFrame([], ORPHANS_SCHEMA)
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
