"""Table contracts: declared schema, key, required columns, text limits.

A contract drives conforming (``conform``), the checks run before any write
(``violations``) and the DDL of keyed relational tables.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql import types as T


@dataclass(frozen=True)
class TableContract:
    name: str
    schema: T.StructType
    key: tuple[str, ...]
    required: tuple[str, ...] = ()
    max_length: int | None = None
    varchar_columns: tuple[str, ...] = field(default=())

    @property
    def columns(self) -> list[str]:
        return [f.name for f in self.schema.fields]

    def string_columns(self) -> list[str]:
        return [f.name for f in self.schema.fields
                if isinstance(f.dataType, T.StringType)]


VIOLATION_SCHEMA = "table_name string, kind string, column_name string, key_text string, n bigint"


def _key_text(cols: Sequence[str]):
    return F.concat_ws("|", *[F.coalesce(F.col(c).cast("string"), F.lit("")) for c in cols])


def duplicate_keys(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Key values occurring more than once, with their count ``n``.

    Null key values group together.  The count is a partial aggregation, so
    a hot key costs one row per task before the shuffle.
    """
    return (df.groupBy(*key).agg(F.count(F.lit(1)).alias("n"))
            .where(F.col("n") > 1))


def row_faults(columns: Sequence[str], contract: TableContract) -> Column:
    """A row's own violations as an array of ``struct<kind, column_name>``."""
    def fault(kind: str, column: str) -> Column:
        return F.struct(F.lit(kind).alias("kind"), F.lit(column).alias("column_name"))

    checks = [F.when(F.col(c).isNull(), fault("null", c)) for c in contract.required]
    if contract.max_length is not None:
        checks += [F.when(F.length(c) > contract.max_length, fault("too_long", c))
                   for c in contract.string_columns() if c in columns]
    return F.filter(F.array(*checks).cast("array<struct<kind: string, column_name: string>>"),
                    lambda x: x.isNotNull())


def violations(df: DataFrame, contract: TableContract,
               table_name: str | None = None) -> DataFrame:
    """Every contract violation of ``df`` as rows of ``VIOLATION_SCHEMA``.

    ``duplicate_key`` rows carry the count of the repeated key value;
    ``null`` and ``too_long`` rows are one per offending (column, row).
    """
    name = table_name or contract.name
    key = list(contract.key)
    dups = (duplicate_keys(df, key)
            .select(F.lit(name).alias("table_name"), F.lit("duplicate_key").alias("kind"),
                    F.lit(None).cast("string").alias("column_name"),
                    _key_text(key).alias("key_text"), F.col("n").cast("bigint")))
    rows = (df.select(_key_text(key).alias("key_text"),
                      F.explode(row_faults(df.columns, contract)).alias("v"))
            .select(F.lit(name).alias("table_name"), "v.kind", "v.column_name", "key_text",
                    F.lit(1).cast("bigint").alias("n")))
    return dups.unionByName(rows)


class ContractViolation(Exception):
    pass


def write_checked(df: DataFrame, contract: TableContract, path: str) -> dict[str, int]:
    """Store ``df`` as Parquet in a new folder and check it in the same pass.

    Faults are counted while the rows are written, and keys are compared on what was
    stored, so the input is computed once.  Raises if a key is null or repeated: the
    folder must then not be published.  Returns the other faults, as ``"null prfnm": 3``.
    """
    faults = {f"null {c}": F.col(c).isNull() for c in {*contract.key, *contract.required}}
    if contract.max_length is not None:
        faults |= {f"too_long {c}": F.length(c) > contract.max_length for c in contract.string_columns()}
    seen = Observation()
    df.observe(seen, F.count("*").alias("rows"), *(F.count_if(f).alias(n) for n, f in faults.items())) \
        .write.option("compression", "snappy").parquet(path)
    found = {n: k for n, k in seen.get.items() if k and n != "rows"}
    nulls = [n for n in found if n in {f"null {k}" for k in contract.key}]
    repeated = contract.key and duplicate_keys(
        df.sparkSession.read.parquet(path), contract.key).limit(1).collect()
    if nulls or repeated:
        raise ContractViolation(f"{contract.name}: {nulls or repeated[0].asDict()}")
    return found


def assert_writable(df: DataFrame, contract: TableContract,
                    allow_duplicates: bool = False) -> None:
    """Block a write while the key is duplicated or a key value is null.

    Other violations (nulls in required non-key columns, long text) are
    reported by ``violations`` and do not block.
    """
    key_only = TableContract(contract.name, contract.schema, contract.key,
                             required=contract.key)
    bad = violations(df, key_only)
    if allow_duplicates:
        bad = bad.where(F.col("kind") != "duplicate_key")
    first = bad.limit(1).collect()
    if first:
        raise ContractViolation(f"{contract.name}: {first[0].asDict()}")
