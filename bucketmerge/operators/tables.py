"""Bucketed Parquet tables: create, load, append, describe, rewrite, drop.

Tables are ordinary Spark catalog tables ``USING parquet CLUSTERED BY (key)
INTO n BUCKETS``.  Because the catalog knows the bucket layout, a scan by
table name yields one partition per bucket and joins or aggregations on the
key need no shuffle.  A read by path would lose that, so every reader here
goes through the catalog.

Writes bind columns by name, hash-partition rows into the table's bucket
count so that each task writes exactly one bucket (one file per bucket per
append), and never sort unless Spark's writer needs it.  Rewrites (merge,
compaction) write a staging table; once that has succeeded, the live table's
catalog entry is pointed at the new files.  No file moves, the entry keeps its
properties, and a failed job leaves the table as it was.
"""

from __future__ import annotations

import re
import uuid
from contextlib import contextmanager
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Property that asks appends to keep one open writer per bucket instead of
# sorting rows by bucket first.
FANOUT_PROPERTY = "write.spark.fanout.enabled"

# Marks a table that only holds files which a rewrite replaced.
REPLACED_PROPERTY = "bucketmerge.replaced"

# Appends that read more bytes of files than this per bucket gather each bucket from compressed parts.
GATHER_BYTES = 32 << 20

# Properties Spark or a metastore adds on its own; they are not user options.
_ENGINE_PROPERTY = re.compile(r"^(spark\.sql\.|transient_lastDdlTime$|option\.|is_managed_location$)")


@dataclass
class TableLayout:
    """What a rewrite must keep: columns, buckets, partition column, options."""

    schema: T.StructType
    bucket_columns: list[str]
    num_buckets: int | None
    partition_columns: list[str] = field(default_factory=list)
    properties: dict[str, str] = field(default_factory=dict)


def _quote(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def _sql_string(value: str) -> str:
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _properties_sql(properties: dict[str, str] | None) -> str:
    if not properties:
        return ""
    pairs = ", ".join(f"{_sql_string(k)}={_sql_string(v)}" for k, v in properties.items())
    return f" TBLPROPERTIES ({pairs})"


def create_bucketed_table(
    spark: SparkSession,
    name: str,
    schema: T.StructType,
    bucket_by: str,
    num_buckets: int,
    properties: dict[str, str] | None = None,
    partition_by: list[str] | None = None,
) -> None:
    """Create an empty Parquet table hashed into ``num_buckets`` on ``bucket_by``.

    Fails if the table exists; nothing is changed then.  ``partition_by``
    adds partition columns (which must be in ``schema``), e.g. a column
    holding the bucket id so single buckets can be replaced on their own.
    """
    cols = ", ".join(f"{_quote(f.name)} {f.dataType.simpleString()}" for f in schema.fields)
    partition_sql = ""
    if partition_by:
        partition_sql = " PARTITIONED BY (" + ", ".join(_quote(c) for c in partition_by) + ")"
    spark.sql(
        f"CREATE TABLE {name} ({cols}) USING parquet{partition_sql} "
        f"CLUSTERED BY ({_quote(bucket_by)}) INTO {int(num_buckets)} BUCKETS"
        f"{_properties_sql(properties)}"
    )


def create_bucket_partitioned_table(
    spark: SparkSession,
    name: str,
    schema: T.StructType,
    bucket_by: str,
    num_buckets: int,
    bucket_column: str = "bucket",
    properties: dict[str, str] | None = None,
) -> None:
    """Create a bucketed table that also keeps each bucket in a folder of
    its own (partitioned by an int column ``bucket_column`` holding the
    bucket id), so single buckets can be replaced without touching the
    others.  Joins on ``bucket_by`` still see the bucket layout."""
    fields = [f for f in schema.fields if f.name != bucket_column]
    full = T.StructType(fields + [T.StructField(bucket_column, T.IntegerType())])
    create_bucketed_table(spark, name, full, bucket_by, num_buckets, properties, [bucket_column])


def table_layout(spark: SparkSession, name: str) -> TableLayout:
    """Schema, bucket spec, partition columns and user properties of a table.

    Read from one ``DESCRIBE TABLE EXTENDED`` and one ``SHOW TBLPROPERTIES``.
    """
    bucket_columns: list[str] = []
    partition_columns: list[str] = []
    num_buckets = None
    section = None
    for row in spark.sql(f"DESCRIBE TABLE EXTENDED {name}").collect():
        col_name = (row.col_name or "").strip()
        if col_name == "# col_name":
            continue
        if col_name.startswith("#"):
            section = col_name
            continue
        if not col_name:
            section = None
            continue
        if section == "# Partition Information":
            partition_columns.append(col_name)
        elif col_name == "Num Buckets":
            num_buckets = int(row.data_type)
        elif col_name == "Bucket Columns":
            bucket_columns = re.findall(r"`((?:[^`]|``)*)`", row.data_type or "")
    return TableLayout(
        schema=spark.table(name).schema,
        bucket_columns=[c.replace("``", "`") for c in bucket_columns],
        num_buckets=num_buckets,
        partition_columns=partition_columns,
        properties=table_properties(spark, name),
    )


def create_table_like(spark: SparkSession, name: str, layout: TableLayout) -> None:
    """Create an empty table with the same columns and buckets."""
    if not layout.bucket_columns or not layout.num_buckets:
        raise ValueError("only bucketed tables can be copied")
    create_bucketed_table(
        spark,
        name,
        layout.schema,
        layout.bucket_columns[0],
        layout.num_buckets,
        partition_by=layout.partition_columns or None,
    )


def describe_columns(spark: SparkSession, name: str) -> DataFrame:
    """The table's columns as the catalog records them.

    Columns: position (1-based), column_name, data_type (lower-case Spark
    SQL type name).
    """
    rows = [
        (i + 1, c.name, c.dataType.lower())
        for i, c in enumerate(spark.catalog.listColumns(name))
    ]
    return spark.createDataFrame(rows, "position int, column_name string, data_type string")


def schema_alignment(source: T.StructType, target: T.StructType) -> list[tuple]:
    """Compare two schemas by column name, ignoring case.

    One tuple per column name in either schema: (lower-case name, target
    type, source type, status) with status ``match``, ``type_differs``,
    ``missing_in_source`` or ``extra_in_source``; types are lower-case Spark
    SQL type names, None where absent.
    """
    src = {f.name.lower(): f.dataType.simpleString() for f in source.fields}
    tgt = {f.name.lower(): f.dataType.simpleString() for f in target.fields}
    out = []
    for name in list(tgt) + [n for n in src if n not in tgt]:
        s, t = src.get(name), tgt.get(name)
        if s is None:
            status = "missing_in_source"
        elif t is None:
            status = "extra_in_source"
        elif s == t:
            status = "match"
        else:
            status = "type_differs"
        out.append((name, t, s, status))
    return out


def check_bindable(source: T.StructType, target: T.StructType) -> None:
    """Refuse a by-name write when a target column is missing or retyped."""
    bad = [r for r in schema_alignment(source, target) if r[3] in ("missing_in_source", "type_differs")]
    if bad:
        raise ValueError(f"input does not bind to the table by name: {bad}")


def bind_by_name(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Select ``schema``'s columns from ``df`` by name (case-insensitive), in
    order.  Extra columns are dropped; a missing column or a column of
    another type is an error, as for ``INSERT ... BY NAME``."""
    check_bindable(df.schema, schema)
    available = {c.lower(): c for c in df.columns}
    return df.select(*[F.col(_quote(available[f.name.lower()])).alias(f.name) for f in schema.fields])


def table_properties(spark: SparkSession, name: str) -> dict[str, str]:
    """User-set properties of a table (engine-added ones left out)."""
    rows = spark.sql(f"SHOW TBLPROPERTIES {name}").collect()
    return {r.key: r.value for r in rows if not _ENGINE_PROPERTY.match(r.key)}


def properties_frame(spark: SparkSession, name: str) -> DataFrame:
    """User-set properties of a table as rows ``(property, value)``."""
    props = spark.sql(f"SHOW TBLPROPERTIES {name}")
    return props.where(
        ~F.col("key").rlike(_ENGINE_PROPERTY.pattern)
    ).select(F.col("key").alias("property"), F.col("value"))


def set_properties(spark: SparkSession, name: str, properties: dict[str, str]) -> None:
    """Set table options; the rows are not touched."""
    if properties:
        spark.sql(f"ALTER TABLE {name} SET{_properties_sql(properties)}")


def settings_for(settings: DataFrame, table_name: str, max_settings: int = 10_000) -> dict[str, str]:
    """Non-null settings of ``table_name`` from a settings table, as a dict.

    A settings table is configuration, small by nature; its size is checked
    before it is brought to the driver.
    """
    rows = (
        settings.where((F.col("table_name") == table_name) & F.col("value").isNotNull())
        .select("setting", "value")
        .limit(max_settings + 1)
        .collect()
    )
    if len(rows) > max_settings:
        raise ValueError(f"more than {max_settings} settings for {table_name}")
    return {r.setting: r.value for r in rows}


def _is_on(value: str | None) -> bool:
    return value is not None and value.strip().lower() == "true"


def append(
    df: DataFrame,
    name: str,
    fanout: bool | None = None,
    bucket_value_column: str | None = None,
    one_file: bool = True,
    in_buckets: bool = False,
) -> None:
    """Append ``df`` to a bucketed table, binding columns by name.

    Rows are hash-partitioned into the table's bucket count on its bucket
    column, so each write task holds one bucket and writes one file, with no need
    to sort its rows.  With
    fanout (by default, the table's ``write.spark.fanout.enabled``), a
    writer may keep one open file per bucket; otherwise it has one open file.
    The one file of a large bucket is gathered from compressed parts (``_gather``), unless
    ``df`` is a table with the same buckets (``in_buckets``), which is read where it lies.
    Without ``one_file``, several tasks share a large bucket and write a file each.
    ``bucket_value_column`` names a partition column to fill with the bucket
    id, for tables partitioned by bucket.
    """
    spark = df.sparkSession
    layout = table_layout(spark, name)
    if not layout.bucket_columns or not layout.num_buckets:
        raise ValueError(f"{name} is not a bucketed table")
    key = layout.bucket_columns[0]
    if bucket_value_column is not None:
        from bucketmerge.functions.buckets import bucket_id

        df = df.withColumn(bucket_value_column, bucket_id(key, layout.num_buckets))
    bound = bind_by_name(df, layout.schema)
    rows = bound.repartition(layout.num_buckets, key) if one_file else bound.hint("rebalance", layout.num_buckets, F.col(key))
    if fanout is None:
        fanout = _is_on(layout.properties.get(FANOUT_PROPERTY))
    settings = {
        # Rows read from a table in the same buckets already sit one bucket
        # per partition; keep that scan bucketed so the write needs no
        # shuffle and still writes one file per bucket.
        "spark.sql.sources.bucketing.autoBucketedScan.enabled": "false",
    }
    open_files = layout.num_buckets if fanout or not one_file else 1
    with session_settings(spark, settings):
        if one_file and not in_buckets and stored_bytes(bound) > layout.num_buckets * GATHER_BYTES:
            _gather(bound, name, layout, open_files)
        else:
            insert_by_bucket(rows, name, open_files)


def _gather(rows: DataFrame, name: str, layout: TableLayout, open_files: int) -> None:
    """Append ``rows`` with one file per bucket, by way of a passing table in the same buckets.

    The task that writes a bucket's file has to read all its rows. Several tasks first
    store them as compressed columns, which take far fewer bytes than shuffled rows.
    """
    spark, parts = rows.sparkSession, staging_name(name)
    create_bucketed_table(spark, parts, layout.schema, layout.bucket_columns[0], layout.num_buckets)
    try:
        with session_settings(spark, {"spark.sql.parquet.compression.codec": "zstd"}):
            append(rows, parts, fanout=False, one_file=False)
        with session_settings(spark, {"spark.sql.sources.bucketing.enabled": "true"}):
            insert_by_bucket(spark.table(parts), name, open_files)
    finally:
        drop_table(spark, parts)


def insert_by_bucket(rows: DataFrame, name: str, open_files: int = 1) -> None:
    """Write rows that lie one bucket per partition, without sorting them by bucket first.

    A partition with more than ``open_files`` buckets has the rest of its rows sorted by Spark.
    """
    with session_settings(rows.sparkSession, {"spark.sql.maxConcurrentOutputFileWriters": str(open_files)}):
        rows.write.insertInto(name)


@contextmanager
def session_settings(spark: SparkSession, settings: dict[str, str]):
    """Apply Spark settings for the duration of a block, then restore them."""
    before = {k: spark.conf.get(k, None) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    try:
        yield
    finally:
        for k, v in before.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)


def drop_table(spark: SparkSession, name: str) -> None:
    """Drop a table with all its files, those a rewrite replaced included; no
    error when it does not exist."""
    spark.sql(f"DROP TABLE IF EXISTS {name} PURGE")
    _drop_replaced(spark, name)


def reload_table(
    spark: SparkSession,
    name: str,
    df: DataFrame,
    schema: T.StructType,
    bucket_by: str,
    num_buckets: int,
    properties: dict[str, str] | None = None,
) -> None:
    """Repeatable full load: drop with files, create in buckets, set
    properties, append ``df``.  Nothing of an earlier load remains."""
    drop_table(spark, name)
    create_bucketed_table(spark, name, schema, bucket_by, num_buckets)
    set_properties(spark, name, properties or {})
    append(df, name)


def store_bucketed(
    spark: SparkSession,
    df: DataFrame,
    name: str,
    bucket_by: str,
    num_buckets: int,
    properties: dict[str, str] | None = None,
    one_file: bool = True,
) -> DataFrame:
    """Create table ``name`` with ``df``'s schema in buckets, append ``df`` (see ``append``),
    and return the table read back through the catalog."""
    create_bucketed_table(spark, name, df.schema, bucket_by, num_buckets, properties)
    append(df, name, fanout=False, one_file=one_file)
    return spark.table(name)


def staging_name(name: str) -> str:
    return f"{name}__staging_{uuid.uuid4().hex[:8]}"


def _drop_replaced(spark: SparkSession, name: str) -> None:
    """Drop the tables that own files which rewrites of ``name`` replaced.

    Only tables marked as done are dropped: after a stop halfway a staging
    table may still share files with the live table.
    """
    *database, table = name.split(".")
    where = f" IN {database[0]}" if database else ""
    for row in spark.sql(f"SHOW TABLES{where} LIKE '{table.lower()}__staging_*'").collect():
        old = ".".join([*database, row.tableName])
        if table_properties(spark, old).get(REPLACED_PROPERTY) == "true":
            spark.sql(f"DROP TABLE IF EXISTS {old} PURGE")


def table_location(spark: SparkSession, name: str, partition: str = "") -> str:
    """Folder of a table, or of one partition (``PARTITION (...)``)."""
    return spark.sql(f"DESCRIBE TABLE EXTENDED {name} {partition}").where("col_name = 'Location'").first().data_type


def _set_location(spark: SparkSession, name: str, location: str, partition: str = "") -> None:
    spark.sql(f"ALTER TABLE {name} {partition} SET LOCATION {_sql_string(location)}")


def _partitions(spark: SparkSession, name: str) -> list[str]:
    """``PARTITION (...)`` clauses of a table partitioned by bucket ids."""
    return [f"PARTITION ({r.partition})" for r in spark.sql(f"SHOW PARTITIONS {name}").collect()]


def swap_in(spark: SparkSession, name: str, staging: str) -> None:
    """Point table ``name`` at the files of the fully written table ``staging``.

    One catalog change commits the new rows; a stop at any step leaves the old
    or the new table.  ``staging`` takes over the replaced files, which stay
    until the next rewrite for queries that still read them.

    Of a table partitioned by bucket id, the partitions that ``staging`` holds
    are replaced, each by one such change, and the others stay.  A stop between
    two of them leaves whole buckets, old or new; the same merge can be run again.
    """
    _drop_replaced(spark, name)
    own = table_location(spark, staging)
    if table_layout(spark, staging).partition_columns:
        live = set(_partitions(spark, name))
        # Dropping the staging table must not delete the folder its new partitions lie in.
        _set_location(spark, staging, f"{own}-replaced")
        for partition in _partitions(spark, staging):
            new, old = table_location(spark, staging, partition), f"{own}-replaced/none"
            if partition in live:
                old = table_location(spark, name, partition)
                _set_location(spark, name, new, partition)
            else:
                spark.sql(f"ALTER TABLE {name} ADD {partition} LOCATION {_sql_string(new)}")
            _set_location(spark, staging, old, partition)
    else:
        old = table_location(spark, name)
        _set_location(spark, name, own)
        _set_location(spark, staging, old)
    set_properties(spark, staging, {REPLACED_PROPERTY: "true"})
    spark.catalog.refreshTable(name)


def rewrite_table(spark: SparkSession, name: str, rows: DataFrame, in_buckets: bool = False) -> None:
    """Replace the rows of table ``name`` by ``rows``, keeping its layout and
    properties.  The write goes to a staging table first; if it fails the
    staging table is dropped and ``name`` is left as it was.  Of a table
    partitioned by bucket id, buckets that ``rows`` lacks stay.  ``in_buckets``
    is passed to ``append``."""
    layout = table_layout(spark, name)
    staging = staging_name(name)
    create_table_like(spark, staging, layout)
    try:
        append(rows, staging, fanout=False, in_buckets=in_buckets)
    except Exception:
        drop_table(spark, staging)
        raise
    swap_in(spark, name, staging)


def compact_table(spark: SparkSession, name: str) -> None:
    """Rewrite a bucketed table so each non-empty bucket is one file.

    The rows are read through the catalog (one partition per bucket), so
    the rewrite needs no shuffle beyond the bucket partitioning itself.
    """
    rewrite_table(spark, name, spark.table(name), in_buckets=True)


def rebucket_table(spark: SparkSession, source: str, target: str, num_buckets: int, bucket_by: str) -> DataFrame:
    """Copy table ``source`` into new table ``target`` in ``num_buckets``
    buckets on ``bucket_by``, keeping every row and the source properties.
    Spark hides the values of properties that look like secrets; they can't be
    copied, so a table that has some is refused."""
    layout = table_layout(spark, source)
    hidden = sorted(k for k, v in layout.properties.items() if "(redacted)" in v)
    if hidden:
        raise ValueError(f"values of {hidden} are hidden and can't be copied; unset them and set them on the new table")
    create_bucketed_table(spark, target, layout.schema, bucket_by, num_buckets, layout.properties)
    append(spark.table(source), target, fanout=False)
    return spark.table(target)


def table_files(spark: SparkSession, name: str) -> DataFrame:
    """Data files of a table with their bucket ids, as Spark named them."""
    return (
        spark.table(name)
        .select(F.col("_metadata.file_path").alias("file_path"))
        .distinct()
        .withColumn("bucket", F.regexp_extract("file_path", r"_(\d{5})\.c\d+", 1).cast("int"))
    )


def bucket_files(spark: SparkSession, name: str) -> dict[int, list[tuple[str, int]]]:
    """The data files (path, bytes) of each non-empty bucket of a table."""
    files = spark.table(name).select(F.col("_metadata.file_path").alias("path"), F.col("_metadata.file_size").alias("size"), F.col("_metadata.file_name").alias("name")).distinct()
    out: dict[int, list[tuple[str, int]]] = {}
    for row in files.orderBy("path").collect():  # one row per file, as Spark's own listing has
        out.setdefault(int(re.search(r"_(\d{5})\.c\d+", row["name"])[1]), []).append((row["path"], row["size"]))
    return out


def stored_bytes(df: DataFrame) -> int:
    """Size of the files that ``df`` reads; 0 for rows that don't come from files."""
    jvm, settings = df.sparkSession._jvm, df.sparkSession._jsc.hadoopConfiguration()
    files = [jvm.org.apache.hadoop.fs.Path(jvm.java.net.URI(f)) for f in df.inputFiles()]
    return sum(f.getFileSystem(settings).getFileStatus(f).getLen() for f in files)
