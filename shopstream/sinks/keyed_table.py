"""A Parquet table with a primary key, written by upsert.

An upsert writes its rows as one more load; nothing stored is rewritten.  Reading
resolves each key to its newest row.  Where loads carry ``message_ts``, ``partition``
and ``offset``, newest means last to arrive in the topic, so the order of loads doesn't
matter.  A load without them, and a deletion, state how things are at their time:
they replace whatever was stored before, and later loads replace them.

``compact`` folds all loads into a new generation of the table, to which readers
switch in one step, when its last file appears.  A write that fails, of a load or of
a generation, leaves only files that no reader sees.  One writer runs at a time.
Loads cost the same however many came before; reading gets dearer with each until
the table is compacted.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shopstream.schema import ARRIVAL_ORDER
from shopstream.sinks.folders import is_complete, numbered, remove

GENERATION, LOAD, DELETED = "generation", "load", "_deleted"
ARRIVAL = {f"_{name}": name for name in ARRIVAL_ORDER}
ARRIVAL_TYPES = {"message_ts": T.TimestampType(), "partition": T.IntegerType(), "offset": T.LongType()}

# Generations begun by this process, which may remove them again.
_own_generations: set[str] = set()


class KeyedTable:
    """A keyed Parquet table at ``path`` with ``schema`` and primary ``keys``."""

    def __init__(self, spark: SparkSession, path: str, schema: T.StructType, keys: list[str]):
        missing = [k for k in keys if k not in schema.fieldNames()]
        if missing:
            raise ValueError(f"key columns {missing} are not in the schema")
        self.spark = spark
        self.path = path
        self.schema = schema
        self.keys = keys
        self._stored_schema = T.StructType([
            *schema.fields, *(T.StructField(stored, ARRIVAL_TYPES[name]) for stored, name in ARRIVAL.items()),
            T.StructField(DELETED, T.BooleanType()), T.StructField(LOAD, T.LongType())])

    def exists(self) -> bool:
        """Whether the table has been created."""
        return self._generation() is not None

    def create_if_absent(self, initial: DataFrame | None = None) -> "KeyedTable":
        """Create the table when it is missing, holding ``initial`` (one row per key)."""
        if not self.exists():
            self._write(self._marked(initial if initial is not None else self.spark.createDataFrame([], self.schema)), self._next_generation(), 0)
        return self

    def read(self) -> DataFrame:
        """The newest row of each key that isn't deleted."""
        return self._newest().select(*self.schema.fieldNames())

    def upsert(self, load: DataFrame, delete: Column | None = None) -> None:
        """Insert or replace the rows of ``load``, which holds one row per key.

        A key present in the load takes all the load's values, nulls included; where
        ``delete`` holds, the key is removed.
        """
        generation = self._generation()
        self._write(self._marked(load, delete), generation, numbered(self.spark, self._folder(generation), LOAD)[-1] + 1)

    def loads(self) -> int:
        """Loads written since the table was created or compacted."""
        return len(numbered(self.spark, self._folder(self._generation()), LOAD)) - 1

    def compact(self) -> list[str]:
        """Fold all loads into one clean copy, without replaced and deleted rows.

        Does nothing if there is nothing to fold.  Earlier generations are removed if this
        process wrote them; the others are returned, for removal once no reader uses them.
        """
        current = self._generation()
        if self.loads():
            rows = self._newest().drop(LOAD)
            current = self._next_generation()
            self._write(rows, current, 0)
        earlier = [self._folder(n) for n in numbered(self.spark, self.path, GENERATION) if n != current]
        for folder in _own_generations.intersection(earlier):
            remove(self.spark, folder)
            _own_generations.discard(folder)
            earlier.remove(folder)
        return earlier

    def stored_rows(self) -> int:
        """Rows in all files of the table, those that readers don't get included."""
        return self.spark.read.schema(self.schema).option("recursiveFileLookup", True).parquet(self.path).count()

    def _folder(self, generation: int) -> str:
        return f"{self.path}/{GENERATION}={generation}"

    def _generation(self) -> int | None:
        """The newest complete generation."""
        return next((n for n in reversed(numbered(self.spark, self.path, GENERATION)) if is_complete(self.spark, f"{self._folder(n)}/{LOAD}=0")), None)

    def _next_generation(self) -> int:
        number = max(numbered(self.spark, self.path, GENERATION), default=-1) + 1
        _own_generations.add(self._folder(number))
        return number

    def _newest(self) -> DataFrame:
        folder = self._folder(self._generation())
        loads = [path for n in numbered(self.spark, folder, LOAD) if is_complete(self.spark, path := f"{folder}/{LOAD}={n}")]
        stored = self.spark.read.schema(self._stored_schema).option("basePath", folder).parquet(*loads)
        if len(loads) == 1:  # one row per key
            return stored.where(~F.col(DELETED))
        of_key = Window.partitionBy(*self.keys)
        newest_first = of_key.orderBy(*(F.desc_nulls_last(c) for c in [*ARRIVAL, LOAD]))
        return (stored.withColumn("_since", F.max(F.when(F.col("_offset").isNull(), F.col(LOAD))).over(of_key))
                .where(F.col("_since").isNull() | (F.col(LOAD) >= F.col("_since")))
                .withColumn("_rank", F.row_number().over(newest_first))
                .where((F.col("_rank") == 1) & ~F.col(DELETED)).drop("_since", "_rank"))

    def _marked(self, df: DataFrame, delete: Column | None = None) -> DataFrame:
        """The rows as they are stored: with their arrival, if they have one, and deletion mark."""
        deleted = F.coalesce(delete, F.lit(False)) if delete is not None else F.lit(False)
        arrival = [F.when(~deleted, F.col(name) if name in df.columns and name not in self.schema.fieldNames() else F.lit(None))
                   .cast(ARRIVAL_TYPES[name]).alias(stored) for stored, name in ARRIVAL.items()]
        return df.select(*(F.col(f.name).cast(f.dataType).alias(f.name) for f in self.schema.fields), *arrival, deleted.alias(DELETED))

    def _write(self, rows: DataFrame, generation: int, load: int) -> None:
        rows.write.parquet(f"{self._folder(generation)}/{LOAD}={load}")
