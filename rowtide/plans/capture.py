"""The shop's captured history: snapshot rows followed by the change log.

Every data product reads the same input model:

* the three snapshot tables are inserts at the snapshot position (seq 0);
* change-log records of the captured tables follow in `seq` order, each seq once
  (repeated deliveries are identical copies);
* deletes are ignored, and insert/update records whose `after` does not decode with
  the declared schema are skipped here and reported as rejects;
* at one position, dimension rows (customers, products) come before orders.

`ShopCapture` holds the inputs and hands out each entity's row states in that model.

Records are decoded before they are deduplicated, so the dedup shuffles only the
typed columns a product needs, never the raw JSON. Consumers whose result cannot
change when a record repeats (latest values, last records, first positions, the
dimension side of an as-of lookup) ask for states with `unique=False` and skip the
dedup shuffle altogether.
"""

from __future__ import annotations

from dataclasses import dataclass, replace
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowtide import schemas
from rowtide.functions.dates import date_to_days, days_to_date
from rowtide.functions.floats import widen_float
from rowtide.operators.cdc import captured, decode_entity, dedup_by_seq
from rowtide.functions.json_codec import with_decoded
from rowtide.operators.scan import BUCKET_ROWS, ScanLayout
from rowtide.session import run_folder
from rowtide.sources.tables import read_change_log, read_snapshot

LOG_COLUMNS = ["seq", "source_table", "op", "key", "after"]


@dataclass(frozen=True)
class ShopCapture:
    """Snapshot tables plus the change log.

    `bucket_rows` is how many records a running scan puts in one bucket.
    `typed` holds the decoded log where `decode_once` has written it.
    """

    change_log: DataFrame
    snapshots: dict[str, DataFrame]
    bucket_rows: int = BUCKET_ROWS
    typed: DataFrame | None = None

    @classmethod
    def load(cls, spark: SparkSession, data_dir: str) -> "ShopCapture":
        return cls(read_change_log(spark, data_dir),
                   {e.name: read_snapshot(spark, data_dir, e) for e in schemas.ENTITIES})

    @cached_property
    def layout(self) -> ScanLayout:
        """How running scans cut this log into buckets."""
        log = captured(self.change_log) if self.typed is None else self.typed
        start = self.snapshots.get(schemas.ORDERS.name)
        return ScanLayout.plan(log, start.count() if start is not None else 0, self.bucket_rows)

    def decode_once(self) -> "ShopCapture":
        """This capture with its log decoded to typed rows in the shared work folder.

        One pass over the log's JSON serves all tables. Jobs that look at several tables,
        or at one repeatedly, then read only the typed columns they need. The text itself
        is kept only for records that do not decode.
        """
        rows = captured(self.change_log).where(F.col("op").isin("c", "u")).select(
            "seq", "source_table", "op", "after")
        decodes = F.lit(False)
        for e in schemas.ENTITIES:
            rows = with_decoded(rows.withColumn(f"_{e.name}_text", F.when(
                F.col("source_table") == e.source_table, F.col("after"))),
                f"_{e.name}_text", e.wire_schema, f"_{e.name}", f"_{e.name}_ok")
            decodes = decodes | F.col(f"_{e.name}_ok")
        typed = rows.select(
            "seq", "source_table", "op", decodes.alias("decodes"),
            F.when(~decodes, F.col("after")).alias("after"),
            *[F.struct(*[F.col(f"_{e.name}").getField(c).alias(c) for c in e.columns]).alias(e.name)
              for e in schemas.ENTITIES])
        path = f"{run_folder(self.change_log.sparkSession, 'decoded-log')}/records"
        typed.write.partitionBy("source_table").parquet(path)
        return replace(self, typed=self.change_log.sparkSession.read.schema(typed.schema).parquet(path))

    # -- the log ---------------------------------------------------------------

    def log(self) -> DataFrame:
        """Records of the captured tables, one per seq."""
        return dedup_by_seq(captured(self.change_log).select(*LOG_COLUMNS))

    def decoded(self, entity: schemas.Entity) -> DataFrame:
        """Insert and update records of `entity`: seq, op, after, decodes, wire columns.

        Repeated deliveries are still present; project, then deduplicate. After
        `decode_once`, `after` is NULL for records that decode.
        """
        if self.typed is not None:
            return self.typed.where(F.col("source_table") == entity.source_table).select(
                "seq", "op", "after", "decodes", f"{entity.name}.*")
        return decode_entity(captured(self.change_log).select(*LOG_COLUMNS), entity)

    def rejected(self, entity: schemas.Entity, unique: bool = True) -> DataFrame:
        """Insert and update records of `entity` whose `after` does not decode, each once.

        With `unique=False` repeated deliveries stay in.
        """
        rows = self.decoded(entity).where(~F.col("decodes")).select("seq", "op", "after")
        return dedup_by_seq(rows) if unique else rows

    # -- row states ------------------------------------------------------------

    def snapshot_states(self, entity: schemas.Entity) -> DataFrame:
        """Snapshot rows as states at seq 0 in the typed output form."""
        snap = self.snapshots[entity.name]
        cols = []
        for name in entity.columns:
            if entity is schemas.PRODUCTS and name == "weight":
                cols.append(widen_float(name).alias(name))
            else:
                cols.append(F.col(name))
        return snap.select(F.lit(schemas.SNAPSHOT_SEQ).cast("long").alias("seq"),
                           F.lit("r").alias("op"), *cols)

    def log_states(self, entity: schemas.Entity, unique: bool = True) -> DataFrame:
        """Decodable insert and update records in the typed output form.

        With `unique=False` repeated deliveries stay in, for idempotent consumers.
        """
        cols = [days_to_date(c).alias(c) if (entity is schemas.ORDERS and c == "order_date")
                else F.col(c) for c in entity.columns]
        states = self.decoded(entity).where(F.col("decodes")).select("seq", "op", *cols)
        return dedup_by_seq(states) if unique else states

    def states(self, entity: schemas.Entity, unique: bool = True) -> DataFrame:
        """Every row state of `entity` in log order: snapshot rows, then decodable records."""
        return self.snapshot_states(entity).unionByName(self.log_states(entity, unique))

    def snapshot_payload(self, entity: schemas.Entity) -> DataFrame:
        """Snapshot rows with their row encoded as a change record's `after` text."""
        snap = self.snapshot_states(entity)
        cols = [date_to_days(c).alias(c) if (entity is schemas.ORDERS and c == "order_date")
                else F.col(c) for c in entity.columns]
        return snap.select("*", F.to_json(F.struct(*cols), {"ignoreNullFields": "false"})
                           .alias("after"))
