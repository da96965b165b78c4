"""JDBC sinks for session results: plain insert and idempotent upsert.

Rows travel from the executors to the database through Spark's JDBC writer, in
parallel and in JDBC batches of at most 100 rows.  They land in a staging table
named for the write, and a single statement then moves them into the target:

* ``append``: ``INSERT INTO target SELECT ... FROM staging``.  A key the target
  already holds violates its primary key and fails the whole insert, which is
  what a plain insert sink must do; nothing is half-written.
* ``upsert``: ``MERGE`` (standard SQL, Derby and most databases) or
  ``INSERT ... ON CONFLICT DO UPDATE`` (PostgreSQL).  Re-sent rows update
  their key, so replaying a micro-batch changes nothing.

Writing the staging table is idempotent (it is overwritten), so a failed
write is retried up to five times; the final statement is one transaction.
Statements are run from the Spark driver over the JVM's ``DriverManager``.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from gapwise.config import JDBC_BATCH_ROWS, JDBC_MAX_RETRIES

# SQLSTATE class of integrity constraint violations (duplicate keys included);
# such failures are never retried.
_INTEGRITY_CLASS = "23"


@dataclass(frozen=True)
class JdbcTarget:
    """A database table reached over JDBC."""

    url: str
    table: str
    properties: dict[str, str] = field(default_factory=dict)
    dialect: str = "standard"  # "standard" (MERGE) or "postgresql" (ON CONFLICT)
    # Column type for text in staging tables, where the database's default
    # text type cannot be compared with the target's key columns.
    staging_string_type: str | None = None
    # Table that remembers the inserts already made (see ``batch_log_ddl``), so
    # that a stream's micro-batch is inserted once however often it is replayed.
    batch_log: str | None = None


def quote(name: str) -> str:
    """A column name quoted as Spark's JDBC writer creates it (case kept)."""
    return '"' + name.replace('"', '""') + '"'


def _connection(spark: SparkSession, target: JdbcTarget):
    jvm = spark.sparkContext._jvm
    props = jvm.java.util.Properties()
    for k, v in target.properties.items():
        if k not in ("driver",):
            props.setProperty(k, v)
    if "driver" in target.properties:
        jvm.java.lang.Class.forName(target.properties["driver"])
    return jvm.java.sql.DriverManager.getConnection(target.url, props)


def execute(spark: SparkSession, target: JdbcTarget, statements: Sequence[str]) -> None:
    """Run statements in one transaction on the target's database."""
    conn = _connection(spark, target)
    try:
        conn.setAutoCommit(False)
        stmt = conn.createStatement()
        for sql in statements:
            stmt.execute(sql)
        conn.commit()
        stmt.close()
    except Exception:
        conn.rollback()
        raise
    finally:
        conn.close()


def is_integrity_error(exc: BaseException) -> bool:
    """Whether an error is a constraint violation such as a duplicate key."""
    text = str(exc)
    return f"SQLSTATE: {_INTEGRITY_CLASS}" in text or "SQLIntegrityConstraintViolation" in text or (
        "duplicate key" in text.lower()
    )


def _write_staging(rows: DataFrame, target: JdbcTarget, staging: str, retries: int) -> None:
    options = dict(
        url=target.url,
        dbtable=staging,
        batchsize=str(JDBC_BATCH_ROWS),
        isolationLevel="READ_COMMITTED",
        **target.properties,
    )
    if target.staging_string_type:
        text_cols = [f.name for f in rows.schema.fields if f.dataType.typeName() == "string"]
        if text_cols:
            options["createTableColumnTypes"] = ", ".join(
                f"`{c}` {target.staging_string_type}" for c in text_cols
            )
    attempt = 0
    while True:
        try:
            rows.write.format("jdbc").mode("overwrite").options(**options).save()
            return
        except Exception as exc:
            attempt += 1
            if attempt > retries or is_integrity_error(exc):
                raise
            time.sleep(min(0.2 * 2**attempt, 5.0))


def _staging_name(target: JdbcTarget) -> str:
    return f"{target.table}_stage_{uuid.uuid4().hex[:10]}"


def _is_logged(spark: SparkSession, target: JdbcTarget, batch: str) -> bool:
    conn = _connection(spark, target)
    try:
        query = conn.prepareStatement(f'SELECT 1 FROM {target.batch_log} WHERE "batch" = ?')
        query.setString(1, batch)
        return query.executeQuery().next()
    finally:
        conn.close()


def append(rows: DataFrame, target: JdbcTarget, *, batch: str | None = None, retries: int = JDBC_MAX_RETRIES) -> None:
    """Plain insert of ``rows``; fails on a key the target already holds.

    With a ``batch`` name and a target that has a ``batch_log``, the name is
    logged in the same transaction, and a batch already logged is skipped.
    """
    spark = rows.sparkSession
    logged = batch is not None and target.batch_log is not None
    if logged and _is_logged(spark, target, batch):
        return
    staging = _staging_name(target)
    cols = ", ".join(quote(c) for c in rows.columns)
    _write_staging(rows, target, staging, retries)
    try:
        name = (batch or "").replace("'", "''")
        log = [f"INSERT INTO {target.batch_log} VALUES ('{name}')"] if logged else []
        execute(spark, target, [*log, f"INSERT INTO {target.table} ({cols}) SELECT {cols} FROM {staging}"])
    finally:
        execute(spark, target, [f"DROP TABLE {staging}"])


def merge_statement(target: JdbcTarget, staging: str, columns: Sequence[str], key: Sequence[str]) -> str:
    """The upsert statement for the target's dialect."""
    cols = ", ".join(quote(c) for c in columns)
    values = [c for c in columns if c not in key]
    if target.dialect == "postgresql":
        updates = ", ".join(f"{quote(c)} = EXCLUDED.{quote(c)}" for c in values)
        return (
            f"INSERT INTO {target.table} ({cols}) SELECT {cols} FROM {staging} "
            f"ON CONFLICT ({', '.join(quote(k) for k in key)}) DO UPDATE SET {updates}"
        )
    on = " AND ".join(f"t.{quote(k)} = s.{quote(k)}" for k in key)
    sets = ", ".join(f"{quote(c)} = s.{quote(c)}" for c in values)
    inserted = ", ".join(f"s.{quote(c)}" for c in columns)
    return (
        f"MERGE INTO {target.table} t USING {staging} s ON {on} "
        f"WHEN MATCHED THEN UPDATE SET {sets} "
        f"WHEN NOT MATCHED THEN INSERT ({cols}) VALUES ({inserted})"
    )


def upsert(
    rows: DataFrame, target: JdbcTarget, key: Sequence[str], *, retries: int = JDBC_MAX_RETRIES
) -> None:
    """Insert or update ``rows`` by ``key``; ``rows`` must hold one row per key."""
    spark = rows.sparkSession
    staging = _staging_name(target)
    _write_staging(rows, target, staging, retries)
    try:
        execute(spark, target, [merge_statement(target, staging, rows.columns, key)])
    finally:
        execute(spark, target, [f"DROP TABLE {staging}"])


def session_results_ddl(table: str = "session_results", *, time_type: str = "TIMESTAMP") -> str:
    """DDL of the session results table: ids up to 255 characters, key (user, start).

    The start is an instant: give ``TIMESTAMP WITH TIME ZONE`` as ``time_type``
    to a database that has it, such as PostgreSQL.
    """
    return (
        f'CREATE TABLE {table} ("user_id" VARCHAR(255) NOT NULL, "total_clicks" BIGINT, '
        f'"session_start_time" {time_type} NOT NULL, PRIMARY KEY ("user_id", "session_start_time"))'
    )


def batch_log_ddl(table: str) -> str:
    """DDL of the table that remembers which micro-batches were inserted."""
    return f'CREATE TABLE {table} ("batch" VARCHAR(255) NOT NULL PRIMARY KEY)'
