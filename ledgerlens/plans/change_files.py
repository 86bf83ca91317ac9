"""Stored tables whose groups are replaced by small change files.

A table is a folder of layers, each a Parquet folder that is never changed, and
of numbered version files that say which layers make up the table::

    <path>/layers/<name>/       rows, and one marker for every group they replace
    <path>/versions/<n>         the layers of version n, oldest first

Replacing groups writes one layer with their new rows and then the next version
file, under its final name in one step.  So a merge writes about as much as it
changes, readers see a version whole or not at all, and what a stopped merge left
behind is never read.  Now and then the layers are put together into one.

Old layers stay where they are for readers of old versions.  There is one writer
at a time: a second one that gets in between fails and changes nothing.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ledgerlens.storage import exists

LAYER, MARKER = "_layer", "_marker"
#: Layers are put together when changes hold more than this share of the first layer's rows, or at this number.
COMPACT_SHARE = 0.5
COMPACT_LAYERS = 30


def _hadoop(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    found = jvm.org.apache.hadoop.fs.Path(path)
    return jvm, found, found.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def _current(spark: SparkSession, path: str) -> tuple[int, dict]:
    """Number and content of the newest version; -1 if there is none."""
    if not exists(spark, f"{path}/versions"):
        return -1, {}
    jvm, folder, fs = _hadoop(spark, f"{path}/versions")
    number = max((int(name) for f in fs.listStatus(folder) if (name := f.getPath().getName()).isdigit()), default=-1)
    if number < 0:
        return number, {}
    stream = fs.open(jvm.org.apache.hadoop.fs.Path(folder, str(number)))
    try:
        return number, json.loads(jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))
    finally:
        stream.close()


def _publish(spark: SparkSession, path: str, number: int, content: dict) -> None:
    """Make ``content`` version ``number``; fails if another writer was faster."""
    jvm, draft, fs = _hadoop(spark, f"{path}/versions/draft-{uuid.uuid4().hex}")
    out = fs.create(draft)
    out.write(json.dumps(content).encode())
    out.close()
    files = jvm.org.apache.hadoop.fs.FileContext.getFileContext(draft.toUri(), spark.sparkContext._jsc.hadoopConfiguration())
    no_options = spark.sparkContext._gateway.new_array(getattr(jvm.org.apache.hadoop.fs, "Options$Rename"), 0)
    files.rename(fs.makeQualified(draft), fs.makeQualified(jvm.org.apache.hadoop.fs.Path(f"{path}/versions/{number}")), no_options)


def _layer(rows: DataFrame, path: str) -> dict:
    """Write a layer and describe it."""
    name = uuid.uuid4().hex
    rows.write.parquet(f"{path}/layers/{name}")
    return {"name": name, "rows": rows.sparkSession.read.parquet(f"{path}/layers/{name}").count()}


def write_table(df: DataFrame, path: str, group: Sequence[str]) -> None:
    """Store ``df`` as the whole next version; ``group`` names the columns by which rows will be replaced."""
    number, _ = _current(df.sparkSession, path)
    rows = df.withColumn(LAYER, F.lit(0)).withColumn(MARKER, F.lit(False))
    _publish(df.sparkSession, path, number + 1, {"group": list(group), "schema": rows.schema.json(), "layers": [_layer(rows, path)]})


def read_table(spark: SparkSession, path: str) -> DataFrame:
    """The rows of the newest version; later merges don't change what this DataFrame reads."""
    _, version = _current(spark, path)
    if not version:
        raise FileNotFoundError(f"no table at {path}")
    return _rows(spark, path, version)


def _rows(spark: SparkSession, path: str, version: dict) -> DataFrame:
    base, *changes = (f"{path}/layers/{layer['name']}" for layer in version["layers"])
    reader = spark.read.schema(StructType.fromJson(json.loads(version["schema"])))
    if not changes:
        return reader.parquet(base).drop(LAYER, MARKER)
    group = version["group"]
    replaced = reader.parquet(*changes).where(MARKER).groupBy(*(F.col(c).alias(f"_by_{c}") for c in group)).agg(F.max(LAYER).alias("_since"))
    same = F.lit(True)
    for c in group:
        same &= F.col(c).eqNullSafe(F.col(f"_by_{c}"))
    rows = reader.parquet(base, *changes).where(~F.col(MARKER)).join(replaced, same, "left")
    return rows.where(F.col(LAYER) >= F.coalesce("_since", F.lit(0))).drop(LAYER, MARKER, "_since", *(f"_by_{c}" for c in group))


def replace_groups(spark: SparkSession, path: str, replacement: DataFrame, touched: DataFrame) -> None:
    """Replace the rows of every group in ``touched`` by those in ``replacement``; groups without any are deleted."""
    number, version = _current(spark, path)
    layers, group = version["layers"], version["group"]
    columns = _rows(spark, path, version).columns
    fresh = replacement.select(*columns).withColumn(MARKER, F.lit(False))
    markers = touched.select(*group).distinct().withColumn(MARKER, F.lit(True))
    change = fresh.unionByName(markers, allowMissingColumns=True).withColumn(LAYER, F.lit(len(layers)))
    version = version | {"layers": [*layers, _layer(change, path)]}
    changed = sum(layer["rows"] for layer in version["layers"][1:])
    if changed > COMPACT_SHARE * layers[0]["rows"] or len(version["layers"]) > COMPACT_LAYERS:
        whole = _rows(spark, path, version).withColumn(LAYER, F.lit(0)).withColumn(MARKER, F.lit(False))
        version = version | {"layers": [_layer(whole, path)]}
    _publish(spark, path, number + 1, version)
